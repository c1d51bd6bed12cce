"""A small ledger written by hand: retries, ties, zero-second steps, missing ENDs.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tabletrek import schemas

STATUS_ROWS = """\
1,shop,a_small,N,Y,N,Y,N,Y,N,Y,N,10
2,shop,b_big,N,Y,N,Y,N,Y,N,Y,N,1200000
3,shop,c_zero,N,Y,N,Y,N,Y,N,Y,N,0
4,shop,d_retry,N,Y,N,Y,N,Y,N,Y,N,500
5,shop,e_running,N,Y,N,Y,N,Y,Y,N,N,3000
6,shop,f_ready,N,Y,N,Y,N,Y,N,N,N,40
7,shop,g_tie,N,Y,N,Y,N,Y,N,N,N,40
8,shop,h_failed,N,Y,N,Y,N,N,N,N,Y,5
9,shop,i_dumped,N,Y,N,Y,N,N,N,N,N,7
10,shop,j_new,N,N,N,N,N,N,N,N,N,2000
11,crm,a_small,N,Y,N,Y,N,Y,N,Y,N,90
12,hr,a_small,N,N,N,N,N,N,N,N,N,1"""

LOG_ROWS = """\
1,2023-12-31 06:00:00,shop,,DUMP,START
2,2024-01-01 08:00:00,shop,a_small,DUMP_DATA,START
3,2024-01-01 08:00:02,shop,a_small,DUMP_DATA,END
4,2024-01-01 09:00:00,shop,,DUMP,END
5,2024-01-01 09:59:59,shop,,IMPORT,START
6,2024-01-01 10:00:00,shop,a_small,IMPORT_DATA,START
7,2024-01-01 10:00:04,shop,a_small,IMPORT_DATA,END
8,2024-01-01 10:00:05,shop,b_big,IMPORT_DATA,START
9,2024-01-01 10:01:35,shop,b_big,IMPORT_DATA,END
10,2024-01-01 10:01:36,shop,c_zero,IMPORT_DATA,START
11,2024-01-01 10:01:36,shop,c_zero,IMPORT_DATA,END
12,2024-01-01 10:02:00,shop,d_retry,IMPORT_DATA,START
13,2024-01-01 10:02:10,shop,d_retry,IMPORT_DATA,START
14,2024-01-01 10:02:16,shop,d_retry,IMPORT_DATA,END
15,2024-01-01 10:02:30,shop,d_retry,IMPORT_DATA,END
16,2024-01-01 10:03:00,shop,e_running,IMPORT_DATA,START
17,2024-01-01 09:59:00,crm,a_small,IMPORT_DATA,END
18,2024-01-01 10:00:00.9,crm,a_small,IMPORT_DATA,START
19,2024-01-01 10:00:02.1,crm,a_small,IMPORT_DATA,END
20,2024-01-01 10:00:00,ghost,x,DUMP_DATA,START"""


def _ts(text: str) -> dt.datetime:
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


def status(spark: SparkSession):
    rows = []
    for line in STATUS_ROWS.splitlines():
        f = line.split(",")
        rows.append((int(f[0]), f[1], f[2], *f[3:12], int(f[12])))
    return spark.createDataFrame(rows, schemas.STATUS)


def log(spark: SparkSession):
    rows = []
    for line in LOG_ROWS.splitlines():
        i, created, schema, table, cat, action = line.split(",")
        rows.append((int(i), _ts(created), schema, table, cat, action, None))
    return spark.createDataFrame(rows, schemas.EVENT_LOG)
