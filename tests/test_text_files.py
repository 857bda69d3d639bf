"""Line numbers and byte positions of files that are read in small blocks."""

import os
import random

from keyline.sources.textfiles import read_lines


def test_places_in_split_files(spark, scratch):
    rng = random.Random(6)
    texts = {
        "large.log": "".join(rng.choice(["", "é", "a\r", "word " * 20, "x" * 900]) + "\n" for _ in range(3000)),
        "mark.log": "\ufefffirst\nsecond\n", "open.log": "\ufeffno newline\nat the end", "plain.log": "one\n\n\nfour", "empty.log": "", "blank.log": "\n"}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    usual = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        lines = read_lines(spark, scratch)
        got = {(os.path.basename(r["path"]), r["line_no"]): (r["byte_pos"], r["line"]) for r in lines.collect()}
        assert lines.rdd.getNumPartitions() > 5
    finally:
        for k, v in usual.items():
            spark.conf.set(k, v)
    want = {}
    for name, text in texts.items():
        position = 0
        for k, line in enumerate(text.split("\n")[:None if text and text[-1] != "\n" else -1], 1):
            want[name, k] = position, line
            position += len(line.encode()) + 1
    assert got == want
