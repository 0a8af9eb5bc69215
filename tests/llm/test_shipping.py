"""Tests that task code is pickled by value, so executors do not need the package installed."""

from __future__ import annotations

import subprocess
import sys

from pyspark import Broadcast, cloudpickle
from pyspark.sql import functions as F

from clickledger.llm import fingerprints, jobs, urls
from tests.llm.corpus import documents, write_tables

UNPICKLE_SCRIPT = "import pathlib, pickle; [pickle.loads(file.read_bytes()) for file in pathlib.Path().glob('*.pickle')]"


def test_task_functions_unpickle_without_package_installed(
    spark, tmp_path, monkeypatch
):
    payloads, original_dumps = [], cloudpickle.dumps

    def dumps_and_capture(value, *args):
        payload = original_dumps(value, *args)
        # A large function is pickled a second time, as a Broadcast handle that only a worker can resolve.
        if not isinstance(value, Broadcast):
            payloads.append(payload)
        return payload

    monkeypatch.setattr(cloudpickle, "dumps", dumps_and_capture)
    data_dir = write_tables(tmp_path)
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.benchmark_contamination,
        jobs.token_digests,
    ):
        job(spark, data_dir)
    fingerprints.fingerprint("text", fingerprints.build_lexicon(documents(spark, [])))
    urls.beta_lower_bound(F.lit(1.0), F.lit(1.0), 0.95)

    for i, payload in enumerate(payloads):
        (tmp_path / f"{i}.pickle").write_bytes(payload)
    assert len(payloads) >= 10
    subprocess.run(
        [sys.executable, "-I", "-c", UNPICKLE_SCRIPT],
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
