"""Export files are read alike however Spark divides them."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest

from tastespark.sources.lines import parse_exports, read_lines

# Made-up exports with all three line ends, an unfinished last line and other characters that end no line.
SHORT = (
    "user_id,recipe_id,date,rating,review\r\n1,2,2010-01-01,5,good\n1,3,2010-02-30,4\r\n\r\n2,3,2011-01-01,3,été\x0bà la\r"
    "3,3,2011-01-01,2\r\r3,4,2011-01-01,-1\n99999999999999999999,4,2011-01-01,1\n\n4,4,x,0.5,,,\r\n4,5,2011-01-01,1"
)
INDEXED = "user_id,recipe_id,date,rating,u,i\n7,8,2012-01-01,5.0,0,1\r\n7,9,2012-01-01,4.0,0\r7,9,2012-01-01,4.0,0\n"


@pytest.fixture
def split_size(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    yield lambda size: [spark.conf.set(name, f"{size}b") for name in names]
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_lines_do_not_depend_on_splits(spark, tmp_path, split_size):
    texts = {"interactions_raw-a+ b.csv": SHORT, "interactions_train-é%20.csv": INDEXED, "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = Counter((name, line) for name, text in texts.items() for line in re.split("\r\n|\r|\n", text))
    for name, text in texts.items():
        if not text or text[-1] in "\r\n":
            want[name, ""] -= 1  # nothing follows the last line end
    for size in (1, 5, 40, 10**6):
        split_size(size)
        lines = read_lines(spark, str(tmp_path))
        assert Counter(map(tuple, lines.collect())) == +want, size
    found = {tuple(r)[1:] for r in parse_exports(lines).collect()}
    new_year = dt.date(2011, 1, 1)
    assert found == {
        (1, 2, dt.date(2010, 1, 1), 5.0), (1, 3, None, 4.0), (2, 3, new_year, 3.0), (3, 3, new_year, 2.0), (4, 4, None, 0.5),
        (4, 5, new_year, 1.0), (7, 8, dt.date(2012, 1, 1), 5.0), (7, 9, dt.date(2012, 1, 1), 4.0),
    }
