"""Tests for line parsing. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest

from shelfmatch.sources import lines
from tests.compare import collect_sorted_rows
from tests.samples import create_df


def create_lines_df(spark, values):
    return create_df(
        spark, [("file", value) for value in values], "file_name string, line string"
    )


def collect_parse_results(parsed_df, *columns):
    """Map each data line to the values of the given columns, and every other line to its status."""
    rows = parsed_df.select("line", "status", *columns).collect()
    return {
        row.line: tuple(row[2:]) if row.status == "data" else row.status for row in rows
    }


def test_line_dialect(spark):
    expected = {
        '"id","title","description","manufacturer","price"': "header",
        '"a1","photo editor","edit photos","acme",19.99': (
            "a1",
            'photo editor "edit photos" "acme"',
        ),
        '"a2","suite","edit, crop","acme",5': ("a2", 'suite "edit, crop" "acme"'),
        '"a3","suite","edit","acme, inc.",5': ("a3,suite", 'edit "acme  inc."'),
        'id,"$1 \\2",,,': ("id", "$1 \\2  "),
        "a4,no quotes,x,y,1": "malformed",
        '"a5","x",,,\N{PARAGRAPH SEPARATOR}': "malformed",
        "": "malformed",
    }
    assert (
        collect_parse_results(
            lines.parse_products(create_lines_df(spark, expected)), "id", "text"
        )
        == expected
    )


def test_line_dialect_matches_regex_on_random_lines(spark):
    def parse_with_regex(line):
        match = re.fullmatch(lines.CATALOG_LINE_PATTERN, line)
        return (
            (match[1].replace('"', ""), " ".join(match.groups()[1:4]))
            if match
            else "malformed"
        )

    rng = random.Random(10)
    values = ["".join(rng.choices('",,a ', k=rng.randrange(25))) for _ in range(2000)]
    assert collect_parse_results(
        lines.parse_products(create_lines_df(spark, values)), "id", "text"
    ) == {v: parse_with_regex(v) for v in values}


def test_csv_dialect(spark):
    expected = {
        "id,title,description,manufacturer,price": "header",
        '"a1","15"" screen, matt","", acme ,\\': (
            "a1",
            '15" screen, matt',
            None,
            " acme ",
            "\\",
        ),
        ',"""",,,': (None, '"', None, None, None),
        '"a2","unclosed,x,y,1': "malformed",
        '"a3",stray"quote,x,y,1': "malformed",
        '"a4" ,t,x,y,1': "malformed",
        "a5,t,x,y": "malformed",
        "a6,t,x,y,1,2": "malformed",
    }
    assert (
        collect_parse_results(
            lines.parse_products(create_lines_df(spark, expected), "csv"),
            *lines.CATALOG_FIELDS,
        )
        == expected
    )


def test_csv_round_trip(spark):
    def to_csv_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue()

    rng = random.Random(11)
    rows = [
        tuple(
            "".join(rng.choices('",\\é ', k=rng.randrange(5))) or None for _ in range(5)
        )
        for _ in range(500)
    ]
    expected = {to_csv_line(row): row for row in rows}
    assert (
        collect_parse_results(
            lines.parse_products(create_lines_df(spark, expected), "csv"),
            *lines.CATALOG_FIELDS,
        )
        == expected
    )


def test_long_pathological_lines_do_not_overflow_or_hang(spark):
    escaped_quotes_line = '"a","' + 'x"",' * 50_000 + '",,,'
    trailing_separator_line = '"a",' * 5000 + "\N{LINE SEPARATOR}"
    for dialect in ("line", "csv"):
        parsed_df = lines.parse_products(
            create_lines_df(spark, [escaped_quotes_line, trailing_separator_line]),
            dialect,
        )
        assert [row.status for row in parsed_df.collect()] == ["data", "malformed"]


def test_unknown_dialect(spark):
    with pytest.raises(ValueError, match="dialect"):
        lines.parse_products(create_lines_df(spark, []), "tsv")


def test_gold_lines(spark):
    expected = {
        '"ours","theirs"': "header",
        '"a, 1"," B"': ("a, 1", " B"),
        '"",""': ("", ""),
        "a,b": "malformed",
    }
    assert (
        collect_parse_results(
            lines.parse_gold(create_lines_df(spark, expected), header="ours"),
            "left_id",
            "right_id",
        )
        == expected
    )


def test_read_preserves_file_names_and_blank_lines(spark, tmp_path):
    (tmp_path / "spring sale+10%.csv").write_bytes(b'"a","lamp",,,1\r\n\r\ncut off')
    parsed_df = lines.read_products(spark, str(tmp_path))
    assert collect_sorted_rows(lines.filter_data_lines(parsed_df), "id") == [("a",)]
    assert collect_sorted_rows(lines.filter_rejected_lines(parsed_df)) == [
        ("spring sale+10%.csv", ""),
        ("spring sale+10%.csv", "cut off"),
    ]


def test_part_files_use_file_name_from_partition_directory(spark, tmp_path):
    (tmp_path / "file_name=007").mkdir()
    for part in "ab":
        (tmp_path / "file_name=007" / part).write_text(part)
    assert collect_sorted_rows(lines.read_lines(spark, str(tmp_path))) == [
        ("007", "a"),
        ("007", "b"),
    ]


def test_stop_words_are_read_verbatim(spark, tmp_path):
    (tmp_path / "words.txt").write_text("The\nof \n\n")
    assert collect_sorted_rows(
        lines.read_stopwords(spark, str(tmp_path / "words.txt"))
    ) == [("",), ("The",), ("of ",)]
