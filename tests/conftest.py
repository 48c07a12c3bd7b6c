import os
import tempfile

import pytest

from formlake.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="formlake-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formlake-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


CELL_SCHEMA = "path string, sheet string, cell_row int, cell_col string, value string, kind string, error string"


def cells_df(spark, rows):
    """Cells from (path, sheet, row, col, value[, kind]) tuples; kind is
    inferred as number for numeric text unless given."""
    out = []
    for r in rows:
        path, sheet, row, col, value = r[:5]
        if len(r) > 5:
            kind = r[5]
        elif value is None:
            kind = "empty"
        else:
            try:
                float(value)
                kind = "number"
            except ValueError:
                kind = "text"
        out.append((path, sheet, row, col, value, kind, None))
    return spark.createDataFrame(out, CELL_SCHEMA)
