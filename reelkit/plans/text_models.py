"""Models over review text: sentiment naive Bayes, topics (LDA), term vectors (word2vec).

Text preparation inside saved pipelines is MLlib-native (a lower-casing regex
tokenizer with the same token rule as the rest of the library, n-grams), so a
loaded model needs only cleaned text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import TOKEN, text_fold
from ..operators.naive_bayes import fit_term_weights, log_odds
from ..operators.topk import top_k_per_group
from ..session import work_dir
from ..sources.sinks import write_table
from .reviews import cleaned_reviews, review_tokens


WHOLE_VOCABULARY = (1 << 31) - 1


def word_and_pair_stages() -> PipelineModel:
    """Cleaned text -> its words and its pairs of neighbouring words, in lower case."""
    return PipelineModel([
        RegexTokenizer(inputCol="body_clean", outputCol="words", pattern=TOKEN, gaps=False,
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")])


def score_sentiment(reviews: DataFrame, model_dir: str, keys: list[str]) -> DataFrame:
    """Log odds of a positive text for rows with ``body_clean``, by the model saved in ``model_dir``."""
    prepared = PipelineModel.load(f"{model_dir}/text").transform(reviews)
    return log_odds(prepared, "terms", keys, reviews.sparkSession.read.parquet(f"{model_dir}/terms"))


def review_sentiment_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on review text: positive (4-5 stars) vs negative (1-2).

    Copies of a text are reduced to the smallest review_id, and the split is
    by a hash of the cleaned text, so no text appears on both sides.  The model is saved as its
    text preparation and a table of terms, and the test texts are scored by the saved copy.
    """
    rev = (cleaned_reviews(spark, data_dir, ("stars",))
           .where((F.col("body_clean") != "") & F.col("stars").isin(1, 2, 4, 5)))
    firsts = rev.groupBy("body_clean").agg(F.min("review_id").alias("review_id"))
    examples = (rev.join(firsts.select("review_id"), "review_id", "left_semi")
                .withColumn("label", (F.col("stars") >= 4).cast("double"))
                .withColumn("is_test", text_fold("body_clean") == 0))
    path = work_dir(spark, data_dir, "tables", "sentiment_examples")
    write_table(examples, path)
    examples = spark.read.parquet(path)
    train, test = examples.where(~F.col("is_test")), examples.where(F.col("is_test"))
    model_dir = work_dir(spark, data_dir, "models", "sentiment_nb")
    preparation = word_and_pair_stages()
    preparation.write().overwrite().save(f"{model_dir}/text")
    write_table(fit_term_weights(preparation.transform(train), "terms", "label"), f"{model_dir}/terms")
    right = (F.col("log_odds") > 0).cast("double") == F.col("label")
    r = score_sentiment(test, model_dir, ["review_id", "label"]).agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"),
        F.avg(right.cast("double")).alias("acc")).first()
    return spark.createDataFrame([(train.count(), int(r["n"]), float(r["rate"] or 0.0),
                                   float(r["acc"] or 0.0))],
                                 "n_train bigint, n_test bigint, test_positive_rate double, "
                                 "accuracy double")


def lda_review_topics(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 40,
                      seed: int = 17, passes: int = 10, min_share: float = 1e-5) -> DataFrame:
    """Topic mixture of every review from an online LDA model over term counts.

    Rows: review_id, topic (the most probable one) and topic_mixture, the
    review's topic proportions.  The fitted model and each topic's top terms
    are saved next to the job's outputs.  Topics are made of terms in at least two reviews and
    ``min_share`` of all: the model holds a number for each topic and term on the driver, and
    a share keeps their number in bounds however many reviews there are.
    """
    toks = review_tokens(spark, data_dir)
    cv = CountVectorizer(inputCol="tokens", outputCol="tf", minDF=max(2.0, min_share * toks.count()), maxDF=0.5,
                         vocabSize=WHOLE_VOCABULARY).fit(toks)
    counts = cv.transform(toks).cache()
    # All steps together draw each review about ``passes`` times, at any size of the table.
    rate = min(1.0, passes / max_iter)
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="tf",
              topicDistributionCol="mix", subsamplingRate=rate, learningOffset=64.0,
              optimizeDocConcentration=True)
    model = lda.fit(counts)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "review_lda"))
    vocab = spark.createDataFrame(list(enumerate(cv.vocabulary)), "idx int, term string")
    topics = (model.describeTopics(10)
              .select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
              .join(vocab, F.col("tw.termIndices") == F.col("idx"))
              .select("topic", (F.col("pos") + 1).alias("rank"), "term",
                      F.col("tw.termWeights").alias("weight")))
    write_table(topics, work_dir(spark, data_dir, "tables", "review_topics"))
    mixed = model.transform(counts).withColumn("mixture", vector_to_array("mix"))
    return mixed.select(
        "review_id",
        F.array_position("mixture", F.array_max("mixture")).cast("int").alias("topic"),
        F.col("mixture").alias("topic_mixture")).withColumn("topic", F.col("topic") - 1)


def _top_neighbours(queries: pd.DataFrame, k: int):
    """mapInPandas body: per partition of term vectors, each query's k most similar terms."""
    q_terms = queries["term"].to_numpy()
    q = np.stack(queries["v"].to_numpy()).astype(np.float64)
    q /= np.maximum(np.linalg.norm(q, axis=1, keepdims=True), 1e-12)

    def run(batches):
        for b in batches:
            if b.empty:
                continue
            terms = b["term"].to_numpy()
            v = np.stack(b["v"].to_numpy()).astype(np.float64)
            v /= np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)
            sims = q @ v.T
            out_t, out_n, out_s = [], [], []
            for i, term in enumerate(q_terms):
                row = sims[i]
                mask = terms != term
                idx = np.where(mask)[0]
                if idx.size == 0:
                    continue
                top = idx[np.argsort(-row[idx], kind="stable")[:k]]
                out_t += [term] * len(top)
                out_n += terms[top].tolist()
                out_s += row[top].tolist()
            yield pd.DataFrame({"term": out_t, "neighbour": out_n, "similarity": out_s})

    return run


def word2vec_review_terms(spark: SparkSession, data_dir: str, k: int = 10, vector_size: int = 64,
                          min_count: int = 5, frequent_share: float = 0.01,
                          query_chunk: int = 2000) -> DataFrame:
    """Term vectors learned from review tokens, and each frequent term's nearest terms.

    Frequent terms are those in at least ``frequent_share`` of the reviews.
    Their (unit) vectors are broadcast in chunks of ``query_chunk`` terms;
    every partition of the vocabulary computes cosine similarities with numpy
    and keeps each query's top ``k``, and the partial lists are merged per
    query -- exact nearest neighbours without a join of all term pairs.
    """
    toks = review_tokens(spark, data_dir).cache()
    # One partition for every two million tokens: few keep the vectors sharp, more share the work.
    n_tokens = toks.agg(F.sum(F.size("tokens"))).first()[0] or 0
    w2v = Word2Vec(numPartitions=1 + n_tokens // 2_000_000, vectorSize=vector_size, minCount=min_count, windowSize=5, maxIter=3, seed=23,
                   inputCol="tokens", outputCol="doc_vec")
    model = w2v.fit(toks)
    model.write().overwrite().save(work_dir(spark, data_dir, "models", "review_word2vec"))
    vectors = model.getVectors().select(F.col("word").alias("term"),
                                        vector_to_array("vector").alias("v"))
    n_docs = toks.count()
    doc_freq = (toks.select("review_id", F.explode(F.array_distinct("tokens")).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    frequent = (vectors.join(doc_freq.where(F.col("df") >= frequent_share * n_docs), "term")
                .select("term", "v").orderBy("term"))
    parts = []
    queries = frequent.toPandas()
    for start in range(0, len(queries), query_chunk):
        chunk = queries.iloc[start:start + query_chunk]
        partial = vectors.mapInPandas(_top_neighbours(chunk, k),
                                      "term string, neighbour string, similarity double")
        parts.append(partial)
    if not parts:
        return spark.createDataFrame([], "term string, rank int, neighbour string, similarity double")
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    ranked = top_k_per_group(merged, "term", [F.desc("similarity"), F.asc("neighbour")], k)
    return ranked.select("term", F.col("rank").cast("int"), "neighbour", "similarity")
