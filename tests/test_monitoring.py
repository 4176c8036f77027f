"""Monitoring reports against reference SQL on the regular and the odd tables."""

import os

import pytest

from riskloom.plans import monitoring, oracle

from .helpers import assert_frames_match, duck


@pytest.mark.parametrize("name,key", [("validation_suite", ["model_name", "split"]),
                                      ("model_comparison", ["n_dev"]), ("vintage_monitoring", ["vintage"])])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, key, folder):
    path = os.path.join(data_root, folder)
    expected = duck(path, oracle.with_views(name))
    got = getattr(monitoring, name)(spark, path)
    assert_frames_match(got, expected, key, rel=1e-9)
