from roadpulse.llm.token_counts import context_limits, token_counts


def test_limits_match_plain_sums(spark):
    lengths = [0, 3, 3, 5, 4095, 4096, 9000, 9000, 70_000]
    histogram = {n: lengths.count(n) for n in lengths}
    out = context_limits(spark.createDataFrame(list(histogram.items()), "n_tokens long, n_docs long")).collect()
    assert len(out) == len(histogram)
    for row in out:
        limit = row.context_limit
        within = [n for n in lengths if n <= limit]
        assert row.n_docs == histogram[limit]
        assert (row.docs_within, row.docs_longer) == (len(within), len(lengths) - len(within))
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths)
        assert row.tokens_lost == sum(max(n - limit, 0) for n in lengths)
        assert row.tokens_within == sum(within)
        assert row.quantile == len(within) / len(lengths)


def test_texts_are_encoded_and_counted(spark):
    documents = spark.createDataFrame([(None, 1), ("", 2), ("the the", 3), ("the the", 3), ("the", 9)],
                                      "text string, n_docs long")
    rows = {r.context_limit: r.n_docs for r in token_counts(documents).collect()}
    assert rows == {0: 2, 2: 2, 1: 1}
    assert token_counts(documents.limit(0)).count() == 0
