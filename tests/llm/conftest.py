import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("corvid-corpus-tests").config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC").config("spark.sql.shuffle.partitions", "4"))
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corvid-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from (doc_id, text) pairs, with columns whose names operators also use."""

    def build(pairs):
        rows = [(i, t, "en", "src0", None if t is None else len(t)) for i, t in pairs]
        df = spark.createDataFrame(rows, DOC)
        return df.selectExpr("*", *(f"'extra' as {c}" for c in ("score", "hash", "size", "gram", "row", "label", "n", "id")))

    return build


@pytest.fixture(scope="session")
def texts():
    """Invented sentences: empty, blank and odd ones, repeats, near copies and a long text."""
    import random

    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdefghiklmnoprstuv", k=r.randint(2, 9))) for _ in range(300)]
    prose = lambda n: " ".join(r.choices(vocabulary, k=n))
    base = prose(120)
    words = base.split()
    near = [" ".join(words[:k] + ["CHANGED"] + words[k + 1:]) for k in (10, 50, 90)]
    out = [None, "", " \t\n", "one", "Two words", base, base, base.upper(), *near, prose(3000), "a\x00b \x1c c d",
           "line one here\nline two here\nline one here\n\n", "été \U0001f600 café!! 123 #tag",
           "this is the MIT License text", "GNU General Public  License and cc-by, the Apache License", "mit mit license"]
    return [*enumerate(out), *((100 + i, prose(r.randint(1, 90))) for i in range(60))]
