import math

import pytest

from corescope.sources.examples import EXAMPLE_SCHEMA, read_example_files, write_example_files

ROWS = [
    (1, 2, "m, \"1\"", "a\nb", 3, math.nan, None, 0.1, 5, "1:010203 ", 1e-300, 2.0),
    (1, 2, "m, \"1\"", "a\nb", 3, math.nan, None, 0.1, 5, "1:010203 ", 1e-300, 2.0),
    (-9, None, "", " é\\ ", None, 1 / 3, 1e22, None, None, "007", None, -0.5),
    (4, 5, "NaN", '"', 0, 0.0, 0.0, 0.0, 0, "\\", 0.0, 0.0),
]


def test_round_trip(spark, tmp_path):
    folder = f"{tmp_path}/files"
    write_example_files(spark.createDataFrame(ROWS, EXAMPLE_SCHEMA).repartition(3), folder)
    got = read_example_files(spark, folder)
    assert got.schema.simpleString() == spark.createDataFrame([], EXAMPLE_SCHEMA).schema.simpleString()
    want = [tuple(None if v == "" else v for v in row) for row in ROWS]
    assert sorted(str(tuple(r)) for r in got.collect()) == sorted(map(str, want))


def test_other_columns_stop_the_job(spark, tmp_path):
    (tmp_path / "part.csv").write_text("example_id,window\n1,2\n")
    with pytest.raises(Exception):
        read_example_files(spark, str(tmp_path)).collect()
