"""Property-based tests that arbitrary text round-trips between Spark and other tools in both directions."""

import csv
import io
import json
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetroll.functions.text import squeeze
from fleetroll.sources.csv_files import read_written_csv, write_csv
from fleetroll.sources.deliveries import open_csv
from fleetroll.sources.list_pages import page_items, parse_pages
from fleetroll.workspace import new_scratch_path
from tests.support.compare import assert_same_rows
from tests.support.datasets import frame
from tests.support.outputs import read_csv_folder

TEXT = st.text(
    st.sampled_from(list('",\r\n\\ #')) | st.characters(codec="utf-8"), max_size=8
)
ROWS = st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=60, max_size=60)

# Each example runs a Spark job, so use few examples with many rows each.
round_trip_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@round_trip_settings
@given(rows=ROWS, quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
def test_parsing_landed_csv_preserves_cell_values(spark, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("a", "b", "c"), *rows])
    (parsed_file,) = open_csv(
        frame(spark, "landed_files", [{"file_bytes": buffer.getvalue().encode()}]),
        "UTF-8",
    ).collect()
    assert [tuple(row.cells) for row in parsed_file.rows] == rows


@round_trip_settings
@given(rows=ROWS)
def test_csv_output_round_trips_through_spark_and_external_reader(spark, rows):
    output_dir = new_scratch_path(spark, "csv")
    schema = "a string, b string, c string"
    write_csv(spark.createDataFrame(rows, schema).coalesce(1), output_dir)
    assert_same_rows(read_csv_folder(Path(output_dir))[1], rows)
    assert_same_rows(read_written_csv(spark, output_dir, schema).fillna(""), rows)


@round_trip_settings
@given(rows=ROWS, escape=st.booleans())
def test_parsing_list_items_preserves_text(spark, rows, escape):
    items = [{"id": item_id, "fields": {name: value}} for item_id, name, value in rows]
    pages = frame(
        spark,
        "list_pages",
        [{"body": json.dumps({"value": items}, ensure_ascii=escape)}],
    )
    parsed_items = page_items(parse_pages(pages)).orderBy("place").collect()
    assert [
        {"id": item.item_id, "fields": item.fields} for item in parsed_items
    ] == items


@round_trip_settings
@given(rows=ROWS)
def test_collapsing_whitespace_is_idempotent(spark, rows):
    df = spark.createDataFrame(
        [("".join(row),) for row in rows], "text string"
    ).coalesce(1)
    for text, once, twice in df.select(
        "text", squeeze("text"), squeeze(squeeze("text"))
    ).collect():
        assert once == twice == " ".join(text.split())
