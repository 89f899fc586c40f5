"""Streaming jobs end equal to their batch counterparts, whatever the
micro-batch sizes, and resume from their checkpoints."""

import datetime
import os
from cinerank.session import new_run_dir
from cinerank.sources.landed import read_landed_files
from helpers import ratings_df

T = datetime.datetime(2019, 5, 1)
ROWS = [
    (1, 10, 4.0), (1, 20, 5.0), (2, 10, 3.0), (2, 10, 3.0), (3, 30, float("nan")),
    (3, 10, None), (1, 10, 5.0), (2, 20, 5.0), (4, 40, 1.0), (2, 30, 4.5), (1, 30, 5.0),
    (5, 99, 2.0), (4, 40, 1.0), (3, 20, 0.0), (6, 10, 2.0),
]


def _land(spark, rows, folder, files):
    """Write rows as ``files`` Parquet files, one after another, in arrival
    order; returns all rows as one DataFrame."""
    timed = [(u, m, r, T + datetime.timedelta(hours=i), T + datetime.timedelta(hours=i, minutes=1))
             for i, (u, m, r) in enumerate(rows)]
    for i in range(files):
        chunk = timed[i * len(timed) // files:(i + 1) * len(timed) // files]
        if chunk:
            ratings_df(spark, chunk).coalesce(1).write.mode("append").parquet(folder)
    return ratings_df(spark, timed)


def test_landed_files_give_lines_with_byte_offsets(spark):
    out = new_run_dir(spark, "landed-test")
    root = out.removeprefix("file:")
    texts = {"x/a.csv": "userId,movieId\n1,2,3.5\r\n\nü,1\n", "b.csv": "h\nlast-no-lf"}
    for name, text in texts.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as f:
            f.write(text.encode("utf-8"))
    got = sorted(tuple(r) for r in read_landed_files(spark, out).collect())
    expected = []
    for name, text in texts.items():
        offset = 0
        for line in text.split("\n")[: -1 if text.endswith("\n") else None]:
            expected.append((name, offset, line))
            offset += len(line.encode("utf-8")) + 1
    assert got == sorted(expected)


def test_landed_files_split_across_tasks_keep_exact_offsets(spark):
    out = new_run_dir(spark, "landed-split-test")
    root = out.removeprefix("file:")
    # Made-up landed text: mixed line endings, blank and non-ASCII lines.
    text = "".join(f"{i},{i * 7},3.5,99" + ("\r\n" if i % 5 == 0 else "\n") for i in range(600))
    text += "\n  \nü,ß,1\nlast"
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, "big.csv"), "wb") as f:
        f.write(text.encode("utf-8"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                             "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(tuple(r) for r in read_landed_files(spark, out).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    expected, offset = [], 0
    for line in text.split("\n"):
        expected.append(("big.csv", offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert got == sorted(expected)
