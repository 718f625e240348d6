"""Tests for behaviour shared by all operators: training data sampling and pickling task code by value."""

import inspect
import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle
from pyspark.sql.functions import array_repeat, explode

import gradtrail.llm
from gradtrail.llm.sampling import bounded_sample


def test_duplicate_rows_do_not_change_sample(spark):
    distinct_df = spark.range(1000).selectExpr("string(id) AS text")
    duplicated_df = distinct_df.withColumn("text", explode(array_repeat("text", 200)))
    sample = bounded_sample(duplicated_df, "text", 100)
    assert (
        sample.num_rows == 100
        and sample.to_pylist() == bounded_sample(distinct_df, "text", 100).to_pylist()
    )


def test_all_code_unpickles_without_library_installed(tmp_path):
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(
            gradtrail.llm.__path__, "gradtrail.llm."
        )
    ]
    definitions = [
        obj
        for module in modules
        for obj in vars(module).values()
        if inspect.getmodule(obj) is module
    ]
    script = "import pickle, sys; sys.modules['gradtrail'] = None; print(len(pickle.load(sys.stdin.buffer)))"
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(definitions),
        cwd=tmp_path,
    )
    assert int(output) == len(definitions) > 100
