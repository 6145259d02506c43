import numpy as np
import pytest

from stayrank.llm import jobs, jobs_sql
from stayrank.llm.host_rules import apply_host_rules, fit_beta_prior
from stayrank.llm.text_statistics import STATISTICS, add_text_statistics
from stayrank.operators import skew
from tests.helpers import assert_rows, column
from tests.llm.corpus import documents, generate_text, query_documents, table

GOOD, SHORT, SYMBOLS = (
    generate_text("good", 30),
    "too short",
    generate_text("symbols", 30).replace(" ", " #"),
)


@pytest.mark.parametrize("which", ["sample", "odd", "empty"])
def test_job_matches_reference_sql(
    spark, sample_dir, odd_docs, no_docs, tmp_path, which
):
    docs = {
        "sample": jobs.read(spark, sample_dir, "documents"),
        "odd": odd_docs,
        "empty": no_docs,
    }[which]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = query_documents(
        docs.select("doc_id", "text", "source"), jobs_sql.CHECK_QUALITY_RULES
    )
    assert_rows(jobs.check_quality_rules(spark, str(tmp_path)), expected)


def test_text_statistics_match_hand_computed_counts(spark):
    counts_by_text = {
        None: (0, 0, 0, 0, 0),
        "é🙂 <b> x": (2, 7, 2, 0, 0),
        "a\n\n \na\n \na\r\na": (4, 4, 0, 2, 0),
        "a b c d e x a b c d e": (11, 11, 0, 0, 10),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
    }
    stats_df = add_text_statistics(documents(spark, counts_by_text)).select(
        "text", *STATISTICS
    )
    assert {row[0]: row[1:] for row in stats_df.collect()} == counts_by_text


def test_values_at_threshold_pass(spark):
    repeated = "aa bb cc dd ee xx aa bb cc dd ee "
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        repeated + generate_text(2, 38),
        repeated + generate_text(2, 39),
    ]
    result = apply_host_rules(add_text_statistics(documents(spark, texts))).sort(
        "doc_id"
    )
    assert column(result, "base_failed") == [True, False, True, False]


@pytest.mark.parametrize("broadcast_rows", [0, skew.MAX_BROADCAST_ROWS])
def test_classifies_hosts_by_smoothed_failure_rate(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    hosts = {f"fine{index}": [GOOD] * 19 + [SYMBOLS] for index in range(10)}
    hosts |= {
        "farm": [SHORT] * 38 + [GOOD] * 2,
        "mixed": [SYMBOLS, GOOD] * 20,
        "new": [SHORT],
        None: [SYMBOLS, SHORT],
    }
    docs = table(
        spark,
        [(host, text) for host, texts in hosts.items() for text in texts],
        "source string, text string",
    )
    result = apply_host_rules(add_text_statistics(docs)).filter(
        "source IS NULL OR source NOT RLIKE 'fine[1-9]'"
    )
    expected = [
        ("fine0", "trusted", GOOD, True),
        ("fine0", "trusted", SYMBOLS, True),
        ("mixed", "suspect", GOOD, True),
        ("mixed", "suspect", SYMBOLS, False),
        ("farm", "blocked", GOOD, False),
        ("farm", "blocked", SHORT, False),
        # The failure rate is 100%, but a single document is too small a sample to block the host.
        ("new", "suspect", SHORT, False),
        (None, None, SYMBOLS, True),
        (None, None, SHORT, False),
    ]
    assert_rows(
        result.select("source", "host_verdict", "text", "kept").distinct(), expected
    )


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 5_000)
    n_failed = rng.binomial(n_docs, rng.beta(3, 12, len(n_docs)))
    hosts = table(
        spark,
        zip(n_docs.tolist(), n_failed.tolist(), strict=True),
        "n_docs long, n_failed long",
    )
    assert fit_beta_prior(hosts) == pytest.approx((3, 12), rel=0.15)


def test_extra_columns_are_preserved_or_overwritten(odd_docs):
    result = apply_host_rules(add_text_statistics(odd_docs))
    assert (
        len(set(result.columns)) == len(result.columns)
        and result.count() == odd_docs.count()
    )
    assert set(column(result, "host")) == {"extra"} and set(column(result, "kept")) == {
        True,
        False,
    }
