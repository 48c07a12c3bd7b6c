import glob
import shutil
import tempfile

from formlake.operators.forms import extract_landing_orders
from formlake.streaming import landing_stream
from tests.conftest import cells_df
from tests.test_forms import LAND, form


def test_stream_matches_batch_and_restarts_cleanly(spark):
    src = tempfile.mkdtemp(prefix="cells-src-")
    out = tempfile.mkdtemp(prefix="cells-out-")
    first = form(LAND + "OSMMQEQ1F2.xlsx", "OSM.MQ/EQ-1F2", [(36, "2", "eixo", "10.50", "21")])
    second = form(LAND + "OSMMQEQ2F2.xlsx", "OSM.MQ/EQ-2F2", [(36, "1", "a", "4", "4"), (37, "1", None, "5", "5")])
    cells_df(spark, first).coalesce(1).write.parquet(f"{src}/part1")
    cells_df(spark, second).coalesce(1).write.parquet(f"{src}/part2")
    # The stream reads files named like the cells table from one folder.
    for i, part in enumerate(("part1", "part2")):
        spark.read.parquet(f"{src}/{part}").coalesce(1).write.parquet(f"{src}/stage{i}")
    for i in range(2):
        f = glob.glob(f"{src}/stage{i}/*.parquet")[0]
        shutil.copy(f, f"{src}/workbook_cells_{i}.parquet")
    q = landing_stream.start(spark, src, f"{out}/orders", f"{out}/ckpt")
    q.awaitTermination()
    once = sorted(tuple(r) for r in landing_stream.current_orders(spark, f"{out}/orders").collect())
    q = landing_stream.start(spark, src, f"{out}/orders", f"{out}/ckpt")
    q.awaitTermination()
    again = sorted(tuple(r) for r in landing_stream.current_orders(spark, f"{out}/orders").collect())
    batch = sorted(tuple(r) for r in extract_landing_orders(cells_df(spark, first + second)).collect())
    assert once == again == batch
    assert len(batch) == 2


def test_all_waiting_files_are_one_batch(spark):
    src, out = tempfile.mkdtemp(prefix="cells-src-"), tempfile.mkdtemp(prefix="cells-out-")
    for i in range(10_001):
        open(f"{src}/workbook_cells_{i}.parquet", "w").close()
    batches = []
    # Without this, listing the files takes a task for each.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", 8)
    # Only the batches are counted; the files are empty and never read.
    stream = landing_stream.cells_stream(spark, src).writeStream.foreachBatch(lambda _, number: batches.append(number))
    stream.option("checkpointLocation", f"{out}/ckpt").trigger(availableNow=True).start().awaitTermination()
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    assert batches == [0]
