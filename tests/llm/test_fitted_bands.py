import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincheck.llm.compression_bands import assess_quality
from raincheck.llm.fitted_bands import fit_min_ratios, tighten_bands
from raincheck.sources.scratch import materialize
from tests.llm.corpus import collect_by_doc_id, create_documents_df, generate_text
from tests.support import collect_rows, collect_sorted_rows, values

BASELINE_DOCS = [
    (doc_id, generate_text(doc_id, round(100 * 1.01**doc_id)), None)
    for doc_id in range(300)
]
# Synthetic menu boilerplate that passes the fixed compression bands.
MENU_TEXT = generate_text("menu", 300).replace(" ", " ||| ")


def run_quality_filter(spark, corpus):
    return materialize(assess_quality(create_documents_df(spark, corpus)))


def collect_rejected_docs(quality_df):
    return collect_sorted_rows(
        tighten_bands(quality_df, fit_min_ratios(quality_df)).filter("NOT kept"),
        "doc_id",
        "reason",
    )


def test_thresholds_match_brute_force(spark):
    quality_df = run_quality_filter(spark, BASELINE_DOCS)
    ratios_by_bucket = defaultdict(list)
    for row in collect_by_doc_id(quality_df).values():
        ratios_by_bucket[math.floor(2 * math.log2(row["n_bytes"]))].append(
            round(row["compression_ratio"], 3)
        )
    quartiles = {
        bucket: np.quantile(ratios, [0.25, 0.75])
        for bucket, ratios in ratios_by_bucket.items()
        if len(ratios) >= 20
    }
    lower_bounds = {
        bucket: q1 - 3 * (q3 - q1) for bucket, (q1, q3) in quartiles.items()
    }
    medians = {
        bucket: np.median(
            [lower_bounds.get(bucket + offset, 0) for offset in range(-2, 3)]
        )
        for bucket in range(64)
    }
    expected = {bucket: median for bucket, median in medians.items() if median}
    assert len(expected) > 5
    assert dict(
        collect_rows(fit_min_ratios(quality_df), "length_class", "lowest_ratio")
    ) == pytest.approx(expected)


def test_menu_text_is_an_outlier_only_within_its_language(spark):
    quality_df = run_quality_filter(
        spark,
        [
            *BASELINE_DOCS,
            (500, MENU_TEXT, None),
            (500, MENU_TEXT, None),
            (501, MENU_TEXT, "rare"),
            (502, None),
            (None, ""),
        ],
    )
    assert values(quality_df.filter("NOT kept"), "doc_id") == [None, 502]
    assert collect_rejected_docs(quality_df) == [
        (None, "too_short"),
        (500, "repetitive"),
        (500, "repetitive"),
        (502, "too_short"),
    ]


@pytest.mark.parametrize(
    ("copied", "n_rejected"),
    [(MENU_TEXT, 300), (generate_text(1, 150) + generate_text(1, 150, "coast"), 0)],
)
def test_heavy_duplication_does_not_skew_thresholds(spark, copied, n_rejected):
    rejected_docs = collect_rejected_docs(
        run_quality_filter(
            spark, [*BASELINE_DOCS, *((doc_id, copied) for doc_id in range(1000, 1300))]
        )
    )
    assert rejected_docs == [(1000 + i, "repetitive") for i in range(n_rejected)]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    colliding_columns = [
        "group",
        "length_class",
        "peers",
        "_peers",
        "_fitted",
        "ratio",
        "count",
        "limit",
    ]
    quality_df = run_quality_filter(spark, BASELINE_DOCS[:1]).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    assert collect_sorted_rows(
        tighten_bands(quality_df, fit_min_ratios(quality_df))
    ) == collect_sorted_rows(quality_df)
    assert collect_rejected_docs(run_quality_filter(spark, [])) == []
