"""Raw text readers number lines and bytes exactly, even when files are split."""

import os

import pytest

from tidewater.sources.quotes import read_quote_csv
from tidewater.sources.tables import read_text_lines_with_positions
from tidewater.sources.text import read_text_files


def test_positions_across_many_splits(spark, scratch):
    lines = [("x" * (i % 37)) + f"é{i}" for i in range(3000)]
    with open(os.path.join(scratch, "big.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(scratch, "small.txt"), "w") as fh:
        fh.write("a\nbb\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        assert spark.read.text(scratch).rdd.getNumPartitions() > 10
        got = {
            (os.path.basename(r["file"]), r["line_index"]): (r["offset"], r["line"])
            for r in read_text_lines_with_positions(spark, scratch).collect()
        }
        docs = read_text_files(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    offset = 0
    for i, line in enumerate(lines):
        assert got[("big.txt", i)] == (offset, line)
        offset += len(line.encode()) + 1
    assert got[("small.txt", 1)] == (2, "bb")
    numbers = sorted(r["line_no"] for r in docs if r["line"] == "bb")
    assert numbers == [2] and len({r["doc_id"] for r in docs}) == 2


def test_carriage_returns_belong_to_lines(spark, scratch):
    with open(os.path.join(scratch, "log"), "wb") as fh:
        fh.write(b"one\rstill one\ntwo\r\nthree\n")
    got = sorted((r["line_index"], r["offset"], r["line"]) for r in read_text_lines_with_positions(spark, scratch).collect())
    assert got == [(0, 0, "one\rstill one"), (1, 14, "two\r"), (2, 19, "three")]


def write_csv(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


# Made-up prices in two column orders.
IN_ORDER = "Date,Open,High,Low,Close,Adj_Close,Volume\n2020-01-02,1,2,0.5,1.5,1.25,10\n"
REVERSED = "Volume,Adj_Close,Close,Low,High,Open,Date\n10,1.25,1.5,0.5,2,1,2020-01-02\n,,,,,,2020-01-03\n"
PRICES = (1.0, 2.0, 0.5, 1.5, 1.25, 10)


def test_quote_columns_are_matched_by_name(spark, scratch):
    write_csv(f"{scratch}/Symbol=007", "a.csv", IN_ORDER)
    write_csv(f"{scratch}/Symbol=b c", "b.csv", REVERSED)
    got = sorted(((r[0], str(r[1]), *r[2:]) for r in read_quote_csv(spark, scratch).collect()), key=lambda r: r[:2])
    assert got == [
        ("007", "2020-01-02", *PRICES),
        ("b c", "2020-01-02", *PRICES),
        ("b c", "2020-01-03", *[None] * 6),
    ]


def test_symbol_given_by_the_caller(spark, scratch):
    write_csv(scratch, "a.csv", IN_ORDER)
    assert [r["Symbol"] for r in read_quote_csv(spark, scratch, symbol="X").collect()] == ["X"]
    assert [r["Symbol"] for r in read_quote_csv(spark, scratch).collect()] == [None]


@pytest.mark.parametrize("header", ["Date,Open,High,Low,Last,Adj_Close,Volume", "Date,Open,High,Low,Close,Adj_Close,Volume,Notes"])
def test_unknown_header_fails(spark, scratch, header):
    write_csv(scratch, "a.csv", IN_ORDER.replace(IN_ORDER.split("\n")[0], header))
    with pytest.raises(Exception, match="unexpected columns"):
        read_quote_csv(spark, scratch).collect()
