"""Test the CSV reader against Python's csv module on synthetic and deliberately corrupted text."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F

from emberline.functions.csv_text import is_well_quoted, split_fields
from emberline.sources.csv_records import CsvText, read_csv_text
from emberline.sources.replay import restore_deliveries
from tests.brute_force import split_csv_records
from tests.odd_tables import LOAD_TIMESTAMPS, TABLE_TYPES
from tests.support import create_df, get_physical_plan


@pytest.fixture
def small_blocks(configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )


def records(csv_text: CsvText, file_id: str) -> list[str]:
    lines_df = csv_text.lines.filter(F.col("file_id") == file_id).orderBy("line_id")
    return [line.record_text for line in lines_df.collect()]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_file_spanning_many_input_splits(small_blocks, tmp_path, folder, ending):
    rng = random.Random(7)
    rows = [
        [
            "".join(rng.choices('ab,""\n\n\\é ', k=rng.choice([0, 3, 8])))
            for _ in range(3)
        ]
        for _ in range(300)
    ]
    rows[100][1] = "a field that spans several blocks without a quote\r\n" * 20
    with open(tmp_path / "one.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=ending).writerows([["a", "b\nb", "c"], *rows])

    csv_text = read_csv_text(folder)

    assert csv_text.files.collect() == [("one.csv", 'a,"b\nb",c')]
    fields_df = csv_text.lines.select(
        "line_id", split_fields(F.col("record_text"))
    ).orderBy("line_id")
    assert [fields for _, fields in fields_df.collect()] == rows


def test_parsing_resumes_after_first_line_of_malformed_record(tmp_path, folder):
    lines = ['1,5" hose', '"closed"then text,"two', 'lines"', "", '1,2,"too', 'wide"']
    lines += ['"stray', '2,"a\nsound one"', '3,"never closed', "4,x"]
    (tmp_path / "a.csv").write_text("\n".join(["a,b", *lines]) + "\n")
    assert records(read_csv_text(folder), "a.csv") == lines


@pytest.mark.parametrize(
    ("block_bytes", "batch_lines"), [(2**20, 10_000), (2**20, 3), (150, 7)]
)
def test_corrupt_files_yield_same_records_for_any_split_or_batch_size(
    configure, tmp_path, folder, block_bytes, batch_lines
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
        }
    )
    rng = random.Random(5)
    plain_lines = "".join(f"{number},plain text\n" for number in range(60))
    file_contents = {
        "noise": "".join(
            rng.choices(['"', '"', ",", "\n", "\n", "a", '","', '"\n'], k=4000)
        )
        + "\n",
        "never closed": f'{plain_lines}1,"stray\n{plain_lines}',
        "closed late": f'{plain_lines}1,"long\n{plain_lines}",3\n{plain_lines}',
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(f"a,b,c\n{text}")

    records_df = read_csv_text(folder).lines.select(
        "file_id", "line_id", "line_count", "record_text"
    )

    assert sorted(records_df.collect()) == sorted(
        (name, line_id, line_count, record_text)
        for name, text in file_contents.items()
        for line_id, line_count, _, record_text in split_csv_records(text, width=3)
    )


def test_empty_quoted_fields_do_not_cause_partition_skew(
    spark, configure, monkeypatch, tmp_path, folder
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    lines = ['a,"",b'] * 1000 + ['a,"two\nlines",b'] + ['a,"",b'] * 1000
    lines.append('a,"over several splits' + '\n,"",' * 400 + '",b')
    (tmp_path / "a.csv").write_text("\n".join(["a,b,c", *lines]) + "\n")
    df_class, group_sizes = type(spark.range(0)), []
    original_repartition = df_class.repartition

    def spy_repartition(df, *keys):
        group_sizes.extend(
            group["count"] for group in df.groupBy(*keys).count().collect()
        )
        return original_repartition(df, *keys)

    monkeypatch.setattr(df_class, "repartition", spy_repartition)

    assert records(read_csv_text(folder), "a.csv") == lines
    assert max(group_sizes) < 150


def test_stored_records_are_read_without_a_shuffle(small_blocks, tmp_path, folder):
    (tmp_path / "a.csv").write_text("a,b\n" + '1,"two\nlines"\n2,one\n' * 100)
    assert "hashpartitioning" not in get_physical_plan(read_csv_text(folder).lines)


def test_reads_special_file_names_gzip_empty_files_and_directories(tmp_path, folder):
    (tmp_path / "day 1+[a]%20.csv").write_text(
        "\N{BYTE ORDER MARK}h\n1", encoding="utf-8"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"h\n2\n"))
    (tmp_path / "empty.csv").touch()
    for name, second_header in (("parts", "h"), ("mixed", "other")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "b.csv").write_text(f"{second_header}\n4\n5\n")
        (tmp_path / name / "a.csv").write_text("h\n3\n")

    csv_text = read_csv_text(folder)

    headers = {"day 1+[a]%20.csv": "h", "packed.csv.gz": "h", "parts": "h"}
    assert dict(csv_text.files.collect()) == headers | {
        "mixed": None,
        "empty.csv": None,
    }
    assert records(csv_text, "parts") == ["3", "4", "5"]


def test_missing_path_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError):
        read_csv_text(folder / "nowhere")
    with pytest.raises(FileNotFoundError):
        read_csv_text(folder, ["nothing.csv"])


def test_very_long_field_does_not_overflow_regex_stack(spark):
    value = 'x"' * 200_000
    df = create_df(
        spark, {"text": "string"}, [{"text": '1,"' + value.replace('"', '""') + '"'}]
    )
    parsed_df = df.select(is_well_quoted(df.text), split_fields(df.text))
    assert parsed_df.first() == (True, ["1", value])


def test_restored_deliveries_preserve_order_across_part_files(
    spark, many_partitions, folder
):
    files = [
        {"file_id": n, "received_at": LOAD_TIMESTAMPS[0], "header_text": f"h{n}"}
        for n in (10, 9)
    ]
    lines = [
        {"line_id": n, "file_id": 9 + n % 2, "record_text": f'"{n}\n"'}
        for n in range(400)
    ]
    archive = CsvText(
        create_df(spark, TABLE_TYPES["csv_files"], files),
        create_df(
            spark, TABLE_TYPES["csv_lines"], random.Random(1).sample(lines, len(lines))
        ),
    )

    restored = restore_deliveries(archive, folder)

    assert [restored[name].file_id for name in sorted(restored)] == [9, 10]
    csv_text = read_csv_text(folder)
    for name, file in restored.items():
        assert len((folder / name).children()) > 1
        expected = [
            line["record_text"] for line in lines if line["file_id"] == file.file_id
        ]
        assert records(csv_text, name) == expected
