"""SQL and CSV dumps: awkward values survive the round trip exactly; bad input fails cleanly."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pytest

from tabletrek.sources import csvio

AWKWARD_STRINGS = [None, "", "NULL", "\\N", "  padded  ", "it's \"quoted\"", "trailing\\",
                   "back\\nslash", "line\nfeed", "cr\r\nlf", "nul\x00byte", "a),(b", "semi;colon",
                   "emoji \U0001F600", "x" * 200_000, "tab\tand\x1actrl-z"]


@pytest.fixture(scope="module")
def awkward(spark):
    rows = []
    for i, s in enumerate(AWKWARD_STRINGS):
        rows.append((i, s, [None, b"", b"\x00\xff"][i % 3],
                     [Decimal("9999999999999999999999999999.9999999999"),
                      Decimal("-0.0000000001"), None, Decimal("0")][i % 4],
                     [1.0e7, -3.5, None, 0.1, 5e-324][i % 5],
                     [dt.date(2024, 2, 29), None][i % 2],
                     [dt.datetime(2024, 1, 1, 0, 0, 0, 123456), None][i % 2]))
    rows.append((99, None, None, None, None, None, None))  # an all-null row
    rows.append((1, "", b"", Decimal("0"), 1.0e7, dt.date(2024, 2, 29), None))  # a repeated id
    rows.append((1, "", b"", Decimal("0"), 1.0e7, dt.date(2024, 2, 29), None))  # a repeated row
    return spark.createDataFrame(
        rows, "id int, s string, b binary, n decimal(38,10), x double, d date, ts timestamp_ntz")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="tabletrek-test-")


def differences(a, b):
    return csvio.compare_multisets(a, b).first().asDict()


def test_csv_round_trip(spark, awkward):
    path = fresh() + "/awkward"
    assert csvio.export_csv(awkward, path) == awkward.count()
    back = csvio.import_csv(spark, path)
    assert differences(awkward, back) == {"rows_read": awkward.count(), "missing": 0, "extra": 0}


# A hand-written dump with comments, DDL, session statements and a multi-row
# INSERT; the values are made up for the test.
HAND_DUMP = [
    "-- dump of `shop`.`t`\r",
    "SET NAMES utf8;\r",
    "DROP TABLE IF EXISTS `t`;\r",
    "CREATE TABLE `t` (\r",
    "  `id` bigint(20) NOT NULL,\r",
    "  `note` varchar(64) DEFAULT NULL,\r",
    "  `amount` decimal(12,2) NOT NULL,\r",
    "  PRIMARY KEY (`id`),\r",
    "  UNIQUE KEY `by_note` (`note`,`amount`)\r",
    ") ENGINE=InnoDB DEFAULT CHARSET=utf8;\r",
    "LOCK TABLES `t` WRITE;\r",
    "INSERT INTO `t` VALUES (1,'it\\'s',1.50),(2,NULL,0x00FF),(3,'a),(b;c',-2.00);\r",
    "INSERT INTO `t` VALUES (4,'back\\\\nslash\\n',1e+07),(5,'',0);\r",
    "UNLOCK TABLES;\r",
]


def hand_lines(spark, path="/dumps/shop/t.sql.gz"):
    return spark.createDataFrame([(path, i + 1, line) for i, line in enumerate(HAND_DUMP)],
                                 "dump_path string, line_no long, line string")
