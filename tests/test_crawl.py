from decimal import Decimal
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from custlake import Layer
from custlake.plans.crawl import DEPRECATED_PROPERTY, crawl
from custlake.schemas import SchemaError
from custlake.sinks import catalog
from custlake.sinks.tables import publish
from tests.helpers import bag, file_states, table, values


@pytest.fixture
def zone(tmp_path):
    return Layer(f"bronze_{uuid4().hex}", str(tmp_path))


def write_to_zone(spark, zone, folder, schema="id int", rows=((1,),)):
    table(spark, schema, rows).write.mode("overwrite").parquet(f"{zone.path}/{folder}")


def test_registers_each_data_folder_as_table(spark, zone, tmp_path):
    for folder in (
        "A/People",
        "B/people",
        "B/Order-Lines",
        "Tickets",
        "A/_temporary/0",
    ):
        write_to_zone(spark, zone, folder)
    (tmp_path / "A/empty").mkdir()
    (tmp_path / "A/marked").mkdir()
    for marker in ("A/marked/_SUCCESS", "A/marked_$folder$", "A/README.txt"):
        (tmp_path / marker).touch()
    files_before = file_states(tmp_path)
    folders = [zone.folder(name) for name in ("A", "B", "Tickets", "missing")]

    names = [result.name for result in crawl(spark, folders, zone)]
    assert (
        names
        == catalog.list_table_names(spark, zone.database)
        == ["b_people", "order_lines", "people", "tickets"]
    )
    assert {
        drift.kind for result in crawl(spark, folders, zone) for drift in result.drift()
    } == {"same"}
    assert file_states(tmp_path) == files_before


def test_name_collision_does_not_replace_existing_table(spark, zone):
    write_to_zone(spark, zone, "B/people")
    crawl(spark, [zone.path], zone)
    write_to_zone(spark, zone, "A/people", rows=[(2,)])
    assert [result.name for result in crawl(spark, [zone.path], zone)] == [
        "a_people",
        "people",
    ]
    assert values(spark.table(zone.table("people")), "id") == [1]


def test_detects_changed_files_and_schema_drift(spark, zone):
    write_to_zone(spark, zone, "t", "id int, zip int, phone string", [(1, 2, "x")])
    crawl(spark, [zone.path], zone)
    assert values(spark.table(zone.table("t")), "id") == [1]

    write_to_zone(spark, zone, "t", "id int, zip int, phone string", [(5, 2, "x")])
    crawl(spark, [zone.path], zone)
    assert values(spark.table(zone.table("t")), "id") == [5]

    write_to_zone(spark, zone, "t", "id int, zip string, year int", [(1, "02", 3)])
    [result] = crawl(spark, [zone.path], zone)
    drift_by_column = {drift.column: drift.kind for drift in result.drift()}
    assert drift_by_column == {
        "id": "same",
        "zip": "retyped",
        "phone": "removed",
        "year": "added",
    }
    assert list(bag(spark.table(zone.table("t")))) == [(1, "02", 3)]


def test_table_is_deprecated_while_its_folder_is_missing(spark, zone, tmp_path):
    def is_deprecated(name):
        crawl(spark, [zone.folder("source")], zone)
        return (
            catalog.describe_table(spark, zone.table(name)).properties.get(
                DEPRECATED_PROPERTY
            )
            == "true"
        )

    write_to_zone(spark, zone, "source/t")
    publish(spark.range(1), zone, "source_of_another_job")
    assert not is_deprecated("t")
    (tmp_path / "source/t").rename(tmp_path / "elsewhere")
    assert is_deprecated("t") and not is_deprecated("source_of_another_job")
    assert spark.table(zone.table("t")).dtypes == [("id", "int")]
    (tmp_path / "elsewhere").rename(tmp_path / "source/t")
    assert not is_deprecated("t")


def test_merges_schemas_across_partitions(spark, zone):
    write_to_zone(spark, zone, "t/year=2023/region=n")
    crawl(spark, [zone.path], zone)
    write_to_zone(
        spark, zone, "t/year=2024/region=n", "id int, status string", [(2, "paid")]
    )
    crawl(spark, [zone.path], zone)
    write_to_zone(spark, zone, "t/year=2025/region=s", "id int", [(3,)])
    crawl(spark, [zone.path], zone)

    assert catalog.describe_table(spark, zone.table("t")).partition_by == (
        "year",
        "region",
    )
    assert spark.sql(f"SHOW PARTITIONS {zone.table('t')}").count() == 3
    expected = {(1, None, 2023, "n"), (2, "paid", 2024, "n"), (3, None, 2025, "s")}
    assert set(bag(spark.table(zone.table("t")))) == expected


def test_widens_column_types_across_files(spark, zone):
    write_to_zone(
        spark,
        zone,
        "t/year=2023",
        "id int, price int, parts array<struct<n:int>>",
        [(1, 5, [{"n": 1}])],
    )
    write_to_zone(
        spark,
        zone,
        "t/year=2024",
        "id bigint, price decimal(4,3)",
        [(2**40, Decimal("0.125"))],
    )
    write_to_zone(
        spark,
        zone,
        "t/year=2025",
        "id int, parts array<struct<n:bigint>>",
        [(3, [{"n": 2**40}])],
    )
    [result] = crawl(spark, [zone.path], zone)
    assert list(result.new_types.values()) == [
        "bigint",
        "decimal(13,3)",
        "array<struct<n:bigint>>",
        "int",
    ]
    df = spark.table(zone.table("t")).selectExpr("id", "price", "parts[0].n")
    assert set(bag(df)) == {
        (1, 5, 1),
        (2**40, Decimal("0.125"), None),
        (3, None, 2**40),
    }

    write_to_zone(spark, zone, "t/year=2026", "id string", [("x",)])
    with pytest.raises(
        SchemaError, match="id is (big)?int in some files and string in others"
    ):
        crawl(spark, [zone.path], zone)


def test_detects_data_files_by_content_not_extension(spark, zone, tmp_path):
    (tmp_path / "t").mkdir()
    pq.write_table(pa.table({"id": [7]}), tmp_path / "t/000000_0")
    (tmp_path / "notes.txt").write_text("no data")
    assert [result.name for result in crawl(spark, [zone.path], zone)] == ["t"]
    assert values(spark.table(zone.table("t")), "id") == [7]
