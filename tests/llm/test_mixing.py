import heapq
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from grantmill.llm import queries
from grantmill.llm.corpus import DOC_KEY, with_key
from grantmill.llm.mixing import cycling_weights, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

WEIGHTS = cycling_weights([1, 2, 3])


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3.0 * sizes[source]
            del weights[source]


def assert_valid_mixture(usage, rows):
    """Assert that ``usage`` meets each source's target. ``rows`` are (doc_id, text, lang, source)."""
    sizes = Counter()
    truncated_docs = Counter()
    sampled_words = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes)
    expected = [
        (n, len(words_of(text)), sizes[s], targets[s], s) for n, text, _, s in rows
    ]
    assert_same_rows([(*row[:4], row[5]) for row in usage], expected)
    for _, size, _, _, words, source in usage:
        assert 0 <= words <= 3 * size
        truncated_docs[source] += words not in (0, size, 2 * size, 3 * size)
        sampled_words[source] += words
    assert sum(sampled_words.values()) <= sum(sizes.values())
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) < 1 and truncated_docs[source] <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_meets_source_targets(spark, sample_dir, scale):
    data_dir = f"{sample_dir}/../{scale}"
    rows = read_sample_rows(data_dir, "documents", "doc_id", "text", "lang", "source")
    assert_valid_mixture(collect_rows(queries.source_mix(spark, data_dir)), rows)


def test_truncates_single_document_source_to_target(spark):
    book = " \n" + random_text("book", 20_000)
    rows = [
        (0, book, "en", "a"),
        *((n, random_text(n, 500), "en", "bc"[n % 2]) for n in range(1, 81)),
    ]
    docs = documents(spark, rows)
    mix = plan_mix(docs, WEIGHTS)
    assert_valid_mixture(collect_rows(mix.usage()), rows)
    texts = collect_rows(mix.documents(docs).select("doc_id", "text"))
    assert sum(len(words_of(text)) for _, text in texts) == 60_000
    assert [text for n, text in texts if n == 0] == [
        " \n" + " ".join(words_of(book)[:10_000])
    ]


def test_schedule_matches_priority_queue_reference(spark, as_on_a_cluster):
    rows = [
        (n, random_text(n, 1 + n * 7 % 23), "en", "aaaabbc"[n % 7]) for n in range(200)
    ]
    docs, sizes = documents(spark, rows), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    sort_keys = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), F.lit(n), *DOC_KEY), 1)
        for n in range(3)
    )
    sort_keys = dict(
        collect_rows(with_key(docs, "doc_id").select("doc_id", F.array(*sort_keys)))
    )

    def schedule_source(source, target):
        emitted_words = 0
        source_rows = [row[:2] for row in rows if row[3] == source]
        for epoch in range(3):
            for doc_id, text in sorted(
                source_rows, key=lambda row: sort_keys[row[0]][epoch]
            ):
                if words := words_of(text)[: int(target) - emitted_words]:
                    emitted_words += len(words)
                    yield emitted_words / target, doc_id, epoch, " ".join(words)

    schedule = heapq.merge(
        *(schedule_source(*item) for item in expected_targets(sizes).items())
    )
    mix = plan_mix(docs, WEIGHTS).documents(docs).orderBy("mix_offset")
    assert collect_rows(mix.select("doc_id", "mix_epoch", "text")) == [
        sample[1:] for sample in schedule
    ]


def test_caps_small_sources_and_is_independent_of_partitioning(
    spark, as_on_a_cluster, configure
):
    sources = ["Zeta"] * 300 + ["web"] * 80 + ["émigré"] * 3 + [None] * 200 + [""] * 100
    rows = [
        (n, random_text(n, 100 + n % 50), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [*EDGE_CASE_ROWS, (9100, "", "en", "wordless")]
    usage = collect_rows(plan_mix(documents(spark, rows), WEIGHTS).usage())
    assert_valid_mixture(usage, rows)
    configure({"spark.sql.shuffle.partitions": "3"})
    repartitioned_mix = plan_mix(documents(spark, rows[::-1]).repartition(5), WEIGHTS)
    assert_same_rows(collect_rows(repartitioned_mix.usage()), usage)


def test_source_proportions_are_stable_throughout_mix(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        (n, random_text(n, rng.randint(5, 15)), "en", "abc"[n % 3]) for n in range(900)
    ]
    docs = documents(spark, rows)
    mix = plan_mix(docs, WEIGHTS).documents(docs)
    assert mix.columns == [*docs.columns, "mix_epoch", "mix_offset"]
    samples = mix.orderBy("mix_offset").collect()
    sizes = [len(words_of(sample.text)) for sample in samples]
    emitted_words = Counter()
    assert [sample.mix_offset for sample in samples] == [0, *accumulate(sizes[:-1])]
    assert len({(sample.doc_id, sample.mix_epoch) for sample in samples}) == len(
        samples
    )
    for sample, size in zip(samples, sizes):
        emitted_words[sample.source] += size
        for source, proportion in {"a": 1 / 6, "b": 2 / 6, "c": 3 / 6}.items():
            assert (
                abs(emitted_words[source] - proportion * sum(emitted_words.values()))
                <= 30
            )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(spark, rows):
    usage = collect_rows(plan_mix(documents(spark, rows), WEIGHTS).usage())
    assert_same_rows(usage, [(row[0], 0, 0, 0.0, 0, "web") for row in rows])
