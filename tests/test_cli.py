"""The command line runs batch and stream jobs by name."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from corvid import catalog
from corvid.jobs.__main__ import main
from corvid.sources.files import read_csv
from corvid.sources.snapshots import read_snapshot


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_batch_and_stream_jobs_by_name(spark, data_root, tmp_out):
    tables = os.path.join(data_root, "sf0.001")
    book = os.path.join(tmp_out, "book")
    spark.read.parquet(os.path.join(tables, "book_lines.parquet")).write.text(book)
    out = os.path.join(tmp_out, "wc")
    main(["word-count", book, out])
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    assert bag(read_csv(spark, out, "word string, count long", header=True)) == \
        bag(catalog.word_count(spark, tables))

    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    shutil.copyfile(os.path.join(tables, "book_lines.parquet"), os.path.join(landing, "a.parquet"))
    streamed = os.path.join(tmp_out, "streamed")
    main(["stream", "word-count", landing, streamed])
    assert bag(read_snapshot(spark, os.path.join(streamed, "table"))) == bag(catalog.word_count(spark, tables))


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        main(["no-such-job"])
