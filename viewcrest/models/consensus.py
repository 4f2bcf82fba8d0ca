"""Rank aggregation of each domain's hourly top-N lists into one consensus ranking.

Scores come from a PageRank-style random walk. Each step picks a list containing the current page and
moves to a page ranked at least as high in it. Only ranks are used, so an hour with a traffic spike
carries no more weight than any other.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType

from viewcrest.functions.hours import to_epoch_hour
from viewcrest.operators.partitioning import repartition_by_keys
from viewcrest.plans.report import best_page_ranks
from viewcrest.schemas import COUNT, PAGE_SCHEMA, extend_schema

NUM_ITERATIONS = 20
DAMPING = 0.85

_PAGE_SCORE_SCHEMA = extend_schema(PAGE_SCHEMA, hours_listed=COUNT, score=DoubleType())


def consensus_scores(
    report: DataFrame, num_iterations: int = NUM_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute a consensus `score` for each page in the report. Scores sum to 1 per domain.

    A domain has at most N rows per hour regardless of its traffic, so a single task can run all of
    its iterations, which avoids two shuffles per iteration.
    """

    def score_domain(rankings: pd.DataFrame) -> pd.DataFrame:
        return _random_walk_scores(rankings, num_iterations, damping)

    rankings = best_page_ranks(report).withColumn(
        "view_hour", to_epoch_hour(col("view_hour"))
    )
    by_domain = repartition_by_keys(rankings, "domain_code").groupBy("domain_code")
    return by_domain.applyInPandas(score_domain, _PAGE_SCORE_SCHEMA)


def _random_walk_scores(
    rankings: pd.DataFrame, num_iterations: int, damping: float
) -> pd.DataFrame:
    rankings = rankings.sort_values(["view_hour", "place"])
    titles, page_index = np.unique(
        rankings["page_title"].to_numpy(), return_inverse=True
    )
    _, hour_offsets, hour_index = np.unique(
        rankings["view_hour"], return_index=True, return_inverse=True
    )
    rank_index = np.arange(len(rankings)) - hour_offsets[hour_index]
    hours_listed = np.bincount(page_index)

    scores = np.full(len(titles), 1 / len(titles))
    contributions = np.zeros((len(hour_offsets), rank_index.max() + 1))
    for _ in range(num_iterations):
        contributions[hour_index, rank_index] = (scores / hours_listed)[page_index] / (
            rank_index + 1
        )
        incoming_mass = np.cumsum(contributions[:, ::-1], axis=1)[:, ::-1][
            hour_index, rank_index
        ]
        scores = (1 - damping) / len(titles) + damping * np.bincount(
            page_index, incoming_mass
        )
    return pd.DataFrame(
        {
            "domain_code": rankings["domain_code"].iloc[0],
            "page_title": titles,
            "hours_listed": hours_listed,
            "score": scores,
        }
    )
