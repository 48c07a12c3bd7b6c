"""Plans do each piece of work once, and for as few rows as they can."""

from formlake import layout
from formlake.operators import forms
from formlake.operators.quality import classified_records
from formlake.operators.reconcile import SHARED_FIELDS, compare_candidates, tables_equal
from tests.conftest import cells_df


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def scans(df, capsys):
    return plan(df, capsys).count("FileScan parquet")


def test_paths_are_judged_for_each_form_not_for_each_cell(spark, capsys):
    cells = cells_df(spark, [("datalake/00_landing/01_JANEIRO_2022/a.xlsx", "OSM", 2, "H", "OSM.MQ/EQ-1F2")])
    above, below = plan(forms.judge_forms(forms.form_rows(cells)), capsys).split("Aggregate", 1)
    assert "~$" in above and "~$" not in below


def test_classified_rows_are_not_grouped_by_cell(spark, capsys):
    cells = cells_df(spark, [(layout.CLASSIFIED_PATH, layout.CLASSIFIED_SHEET, 1, "A", "mês")])
    assert "distinct" not in plan(classified_records(cells), capsys)


def test_whole_forms_give_the_same_headers_and_items_as_their_cells(spark):
    folder = "datalake/00_landing/01_JANEIRO_2022/"
    cells = cells_df(spark, [
        (folder + "a.xlsx", "OSM", 2, "H", "OSM.MQ/EQ-1F2"), (folder + "a.xlsx", "OSM", 19, "A", "EQUIPE"), (folder + "a.xlsx", "OSM", 36, "A", "2"),
        (folder + "a.xlsx", "OSM", 37, "C", "x"), (folder + "a.xlsx", "OSM", 38, "J", None), (folder + "a.xlsx", "OSM", 60, "J", "5"),
        (folder + "b.xlsx", "OUTRA", 36, "A", "2"), ("datalake/00_landing/c.txt", "OSM", 36, "B", "eixo"),
    ])
    whole = forms.form_rows(cells)
    for ours, theirs in ((forms.headers_of_forms(whole), forms.extract_form_headers(cells)), (forms.items_of_forms(whole), forms.extract_form_items(cells))):
        assert ours.columns == theirs.columns and sorted(map(str, ours.collect())) == sorted(map(str, theirs.collect()))
        assert not ours.isEmpty()


def test_candidates_are_compared_in_one_pass(spark, tmp_path, capsys):
    columns = ["path", *[c for _, c, _, _ in SHARED_FIELDS]]
    schema = ", ".join(f"{c} {'decimal(20,6)' if c in ('qtd', 'valor_unit', 'valor_total') else 'string'}" for c in columns)

    def stored(name, *rows):
        df = spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)
        df.write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    ours = stored("ours", {"path": "1", "formulario": "A", "tipo": "x", "local": "p"}, {"path": "2", "formulario": "B"})
    theirs = stored("theirs", {"path": "1", "formulario": "A", "tipo": "X", "local": "q"}, {"path": "3", "formulario": "C"})
    found = compare_candidates(ours, theirs)
    assert scans(found, capsys) == 2
    assert {tuple(r) for r in found.collect()} == {
        ("CAMPO_DIVERGENTE", "A", "local", "p", "q"), ("AUSENTE_RELEITURA", "B", None, None, None), ("AUSENTE_EXTRACAO", "C", None, None, None),
    }


def test_tables_are_compared_in_one_pass(spark, tmp_path, capsys):
    for name, rows in {"a": [(1, "x"), (1, "x"), (1, "x"), (2, None)], "b": [(1, "x"), (2, None), (3, "y"), (3, "y")]}.items():
        spark.createDataFrame(rows, "n int, t string").write.parquet(str(tmp_path / name))
    found = tables_equal(spark.read.parquet(str(tmp_path / "a")), spark.read.parquet(str(tmp_path / "b")))
    assert scans(found, capsys) == 2
    assert {tuple(r) for r in found.collect()} == {("intended_only", 2, '{"n":1,"t":"x"}'), ("written_only", 2, '{"n":3,"t":"y"}')}
