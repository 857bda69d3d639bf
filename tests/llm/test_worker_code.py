"""Models reach workers that cannot import the package."""

import os
import subprocess
import sys

import keyline

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import functions as F
from keyline.llm import class_lm, toxicity
from keyline.session import build_session
spark = build_session("local[2]", shuffle_partitions=2)
docs = spark.range(60).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "oh grumblewort you are").otherwise("a quiet day at sea").alias("text"))
class_lm.score(docs, *class_lm.learn(docs)).collect()
field = toxicity.train(docs.withColumnRenamed("doc_id", "id"), docs.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic")))
print("rows", toxicity.toxicity(docs, field).count())
"""


def test_models_travel_with_their_code(scratch):
    """Runs from another folder, with the package on the path of Spark's driver only."""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(keyline.__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "rows 60" in done.stdout, done.stderr[-3000:]
