"""Tests that task code is pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from surgeline.llm import (
    bucket_links,
    deobfuscation,
    filter_audit,
    jaccard_join,
    phrase_counts,
)

TASK_CODE = (
    bucket_links._find_edges_in_groups,
    bucket_links._build_bitmaps,
    bucket_links._prefilter_tiles,
    deobfuscation.CharacterModel,
    filter_audit._compute_step_counts,
    jaccard_join._compute_signatures,
    jaccard_join._route_signatures,
    jaccard_join._filter_shared_signatures,
    phrase_counts._route_suffixes,
    phrase_counts._count_bucket_phrases,
)


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['surgeline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(TASK_CODE), check=True
    )
