"""Test CSV exports and both types of data lake layer."""

import pytest
from pyspark.errors import AnalysisException
from parcelcast.sources.exports import read_csv, read_csv_inferred, write_csv
from parcelcast.sources.lake import ParquetLayer
from parcelcast.sources.schemas import TABLES
from tests.support import table, values

SELLERS = TABLES["sellers"].schema
REVIEWS = TABLES["order_reviews"].schema


@pytest.fixture
def csv_file(tmp_path):
    def write_file(text: str) -> str:
        (tmp_path / "export.csv").write_bytes(text.encode())
        return str(tmp_path / "export.csv")

    return write_file


def test_csv_round_trip_preserves_free_text(spark, tmp_path):
    # The review comments are synthetic test data.
    texts = [
        ' a, "b" ',
        "ends in \\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "\r",
        " ",
        "ótimo 🎉",
        "long, " * 20_000,
    ]
    reviews_df = table(
        spark,
        REVIEWS,
        *(
            (f"r{index}", None, index, "title", text)
            for index, text in enumerate(texts)
        ),
    )
    write_csv(reviews_df, str(tmp_path / "reviews"))
    assert (
        sorted(read_csv(spark, str(tmp_path / "reviews"), REVIEWS).collect())
        == reviews_df.collect()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_matches_columns_by_name_and_parses_null_markers(
    spark, csv_file, line_end
):
    header = "seller_state,extra,seller_id,seller_city,seller_zip_code_prefix"
    lines = [header, 'SP,x,a,"NA",01037', ",x,b,na,3.0", "n/a,x,c,,?"]
    sellers_df = read_csv(spark, csv_file(line_end.join(lines)), SELLERS)
    assert sellers_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SELLERS
    ]
    assert sellers_df.collect() == [
        ("a", 1037, None, "SP"),
        ("b", 3, "na", None),
        ("c", None, None, None),
    ]


def test_read_csv_raises_on_missing_column_or_file(spark, csv_file, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns seller_city, seller_state"):
        read_csv(spark, csv_file("seller_id,seller_zip_code_prefix\na,1\n"), SELLERS)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "absent.csv"), SELLERS)


def test_schema_inference_ignores_missing_values(spark, csv_file):
    df = read_csv_inferred(
        spark, csv_file("id,zip,price.net\n7a,01037,NA\n8,null,2.5\n")
    )
    assert df.dtypes == [("id", "string"), ("zip", "bigint"), ("price.net", "double")]
    assert df.collect() == [("7a", 1037, None), ("8", None, 2.5)]


def test_replacing_table_does_not_affect_existing_readers(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path))
    layer.replace("numbers", spark.range(3))
    layer.append("numbers", spark.range(2))
    snapshot_df = layer.read("numbers")
    old_loads = layer.loads("numbers")
    layer.replace("numbers", snapshot_df.distinct())
    assert (snapshot_df.count(), layer.read("numbers").count()) == (5, 3)
    assert layer.superseded("numbers") == [load.path for load in old_loads]


def test_compaction_merges_small_appends_without_rewriting_large_load(spark, tmp_path):
    layer = ParquetLayer(spark, str(tmp_path))
    layer.replace("numbers", spark.range(100, 20_000))
    large_load = layer.loads("numbers")[0]
    for row_id in range(10):
        layer.append("numbers", table(spark, "id long", (row_id,)))
        layer.compact("numbers", "id", merge_from=3)
        assert (
            layer.loads("numbers")[0] == large_load and len(layer.loads("numbers")) <= 3
        )
    assert values(layer.read("numbers"), "id", order="id") == [
        *range(10),
        *range(100, 20_000),
    ]
