"""Predict a patent's main CPC subsection from its text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.text import words
from grantmill.operators.joins import skew_join
from grantmill.plans import facts
from grantmill.sources.release import Release
from grantmill.sources.staging import Scratch, stage

# Documents are scored in blocks. Each block is joined only to the counts of the words it contains.
_DOCUMENTS_PER_BLOCK = 2048


def classify_patent_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the main subsection of each unclassified patent from its title and full abstract.

    Classified patents whose number ends in 0 or 5 form a holdout set and are also scored, so
    accuracy can be estimated by comparing ``actual_class`` with ``predicted_class``.
    """
    release = Release(spark, tables_dir)
    texts = facts.distinct_patents(release["patent"]).select(
        "patent_no", "title", "abstract"
    )
    labelled = texts.join(
        facts.main_subsections(release["cpc_current"]), "patent_no", "left"
    )
    documents = labelled.select(
        "patent_no", "class", words("title", "abstract").alias("words")
    )
    is_training = F.col("class").isNotNull() & ~F.substring("patent_no", -1, 1).isin(
        "0", "5"
    )
    with Scratch(spark, "wording") as scratch:
        documents = scratch.stage(documents, "documents")
        predictions = classify_words(
            documents.filter(is_training), documents.filter(~is_training)
        )
    return predictions.select(
        "patent_no", F.col("class").alias("actual_class"), "predicted_class"
    )


def classify_words(
    training: DataFrame, documents: DataFrame, smoothing: float = 0.04
) -> DataFrame:
    """Classify ``documents`` with naive Bayes, replacing ``words`` with ``predicted_class``.

    ``training`` needs ``words`` and ``class`` columns. If it is empty, predictions are null. The
    model is a table of counts per word and class, so rare words need no pruning; only one row per
    class is collected to the driver. Out-of-vocabulary words are ignored, and ties go to the
    lowest class.
    """
    spark = documents.sparkSession
    passthrough = documents.drop("words")
    unclassified = passthrough.withColumn("predicted_class", F.lit(None).cast("string"))
    class_stats = (
        training.groupBy("class").agg(F.count("*"), F.sum(F.size("words"))).collect()
    )
    if not class_stats:
        return stage(unclassified, "predictions")
    classes, doc_counts, word_totals = zip(*sorted(class_stats))

    with Scratch(spark, "bayes") as scratch:
        by_word_class = training.select(
            "class", F.explode("words").alias("word")
        ).groupBy("word", "class")
        counts_per_word = F.collect_list(F.struct("class", "count")).alias("seen")
        model = by_word_class.count().groupBy("word").agg(counts_per_word)
        model, vocab_size = scratch.stage_measured(model, "model", F.count("*"))
        log_prior = np.log(doc_counts)
        log_unseen = np.log(
            smoothing / (np.array(word_totals) + smoothing * max(vocab_size, 1))
        )

        def predict(block: pa.Table, block_model: pa.Table) -> pa.Table:
            counts = block_model["seen"].combine_chunks()
            tokens = block["words"].combine_chunks()
            class_ids = pc.index_in(
                counts.flatten().field("class"), pa.array(classes)
            ).to_numpy()
            log_lift = np.log1p(counts.flatten().field("count").to_numpy() / smoothing)
            entries = pa.ListArray.from_arrays(
                counts.offsets, np.arange(len(class_ids))
            )
            token_ids = pc.index_in(tokens.values, block_model["word"].combine_chunks())
            predictions = []
            for doc_token_ids in pa.ListArray.from_arrays(tokens.offsets, token_ids):
                term_ids, term_freqs = np.unique(
                    doc_token_ids.values.drop_null(), return_counts=True
                )
                doc_entries = entries.take(term_ids)
                entry_ids = doc_entries.flatten().to_numpy()
                weights = np.repeat(term_freqs, doc_entries.value_lengths())
                class_lifts = np.bincount(
                    class_ids[entry_ids], log_lift[entry_ids] * weights, len(classes)
                )
                predictions.append(
                    classes[
                        np.argmax(
                            log_prior + term_freqs.sum() * log_unseen + class_lifts
                        )
                    ]
                )
            return block.drop_columns(["words", "_block"]).append_column(
                "predicted_class", [predictions]
            )

        block_id = F.expr(f"monotonically_increasing_id() div {_DOCUMENTS_PER_BLOCK}")
        blocks = scratch.stage(documents.withColumn("_block", block_id), "blocks")
        block_words = blocks.select(
            F.col("_block").alias("asker"), F.explode("words").alias("word")
        )
        model_by_block = skew_join(block_words.distinct(), model, "word").groupBy(
            "asker"
        )
        scored = (
            blocks.groupBy("_block")
            .cogroup(model_by_block)
            .applyInArrow(predict, unclassified.schema)
        )
        return stage(scored, "predictions")
