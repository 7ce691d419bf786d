"""Contract a graph within each task to reduce shuffled edges and distributed iterations."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_edges(edges_df: DataFrame) -> DataFrame:
    """Replace each batch of edges (``a``, ``b``) with one star graph per connected component."""
    non_loop_df = edges_df.select("a", "b").where("a <> b")
    return non_loop_df.mapInPandas(_contract_to_stars, non_loop_df.schema)


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return component labels (minimum connected index) after adding edges ``src`` to ``dst``."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in batches:
        codes, nodes = pd.factorize(pd.concat([edges.a, edges.b]), sort=True)
        labels = merge_labels(np.arange(len(nodes)), *np.split(codes, 2))
        yield pd.DataFrame({"a": nodes, "b": nodes[labels]})
