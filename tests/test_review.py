"""Lists for records staff: order and margins of unlabelled documents, and a stable class order and forest."""

from __future__ import annotations

import os

import pytest
from shelfmark.plans import labels, training
from shelfmark.plans.corpus import Corpus


@pytest.fixture(scope="module")
def source_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_node_classes_extend_the_shared_order(spark, source_dir):
    corpus = Corpus.of(spark, source_dir)
    for target, names in training.dictionaries(corpus).items():
        found = training.node_dictionaries(corpus)[target]
        assert found[:len(names)] == names and len(set(found)) == len(found)
