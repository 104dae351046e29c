"""N-gram analyses: frequencies over time, next-word completions and collocations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log2,
    posexplode,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from wordtide.functions.expressions import per_million, total
from wordtide.operators.corpus import Corpus
from wordtide.operators.lookup import fits_broadcast, lookup
from wordtide.operators.ngrams import NGRAM_LEVELS, gram, token_windows, word_columns
from wordtide.operators.ranking import top_n_per_group
from wordtide.operators.recurrence import top_next_words, find_frequent_ngrams
from wordtide.operators.sieve import NgramBloomFilter
from wordtide.operators.text_corpus import TextCorpus
from wordtide.operators.vocabulary import (
    build_vocabulary,
    encode_tokens,
    decode_word_ids,
    word_counts,
)
from wordtide.runtime import materialize
from wordtide.studies.timeline import filter_plausible_years

WORD_LIST_SIZES = (100, 1_000, 10_000, 100_000, 1_000_000)

# The first ranking pass only considers n-grams whose count is at least this fraction of their
# group's word count. This bounds the number of candidates regardless of corpus size.
_INITIAL_THRESHOLD_SHARE = 1e-6
_THRESHOLD_DIVISOR = 16


def find_recurring_phrases(
    corpus: Corpus, levels: Sequence[int], min_uses: int, by: str, texts: bool = False
) -> DataFrame:
    """Return ``(n, gram, <by>, uses, first, last)`` for n-grams with a total count >= ``min_uses``.

    ``first`` and ``last`` are the n-gram's minimum and maximum ``by`` values, and ``texts`` is as
    in :meth:`Corpus.totals`. A text corpus grouped by an integer field, such as a year, computes
    all levels in one shuffle. Otherwise levels are counted in ascending order, each pruned by a
    Bloom filter built from the previous level.
    """
    if group_type := _get_integral_group_type(corpus, by):
        results = _find_recurring_in_texts(corpus, levels, min_uses, by)
        casts = {
            name: col(name).cast(group_type) for name in ("group", "first", "last")
        }
        results = results if texts else results.drop("texts")
        return results.withColumns(casts).withColumnRenamed("group", by)
    bloom_filter, results = NgramBloomFilter(), []
    for n in sorted(levels):
        key = ["fingerprint", *word_columns(n)]
        aggs = {"all_uses": F.sum("uses"), "first": F.min(by), "last": F.max(by)}
        recurring = materialize(
            corpus.totals(n, by, texts=texts, sieve=bloom_filter)
            .withColumns(
                {name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()}
            )
            .where(col("all_uses") >= min_uses)
        )
        if 1 < n < max(levels):
            bloom_filter = bloom_filter.refined(recurring, n)
        ngrams = recurring.select(lit(n).alias("n"), gram(n).alias("gram"), "*")
        results.append(ngrams.drop("all_uses", *key))
    return reduce(DataFrame.union, results)


def _get_integral_group_type(corpus: Corpus, by: str) -> IntegralType | None:
    """Return the field's type if all levels can be grouped by it in one shuffle, else ``None``."""
    dtype = corpus.documents(by).schema[0].dataType
    return (
        dtype
        if isinstance(corpus, TextCorpus) and isinstance(dtype, IntegralType)
        else None
    )


def _find_recurring_in_texts(
    corpus: TextCorpus, levels: Sequence[int], min_uses: int, by: str
) -> DataFrame:
    documents, vocabulary = corpus.in_word_ids(by)
    ngrams = find_frequent_ngrams(
        materialize(documents.toDF("group", "tokens")), levels, min_uses
    )

    def decode_level(n: int) -> DataFrame:
        df = decode_word_ids(ngrams[n], vocabulary, word_columns(n))
        return df.select(lit(n).alias("n"), gram(n).alias("gram"), "*").drop(
            *word_columns(n)
        )

    return reduce(DataFrame.union, map(decode_level, sorted(levels)))


def build_ngram_year_table(
    corpus: Corpus, year: str, levels: Sequence[int] = NGRAM_LEVELS, min_uses: int = 10
) -> DataFrame:
    """Return ``(n, gram, year, uses, texts, per_million)`` for n-grams totaling >= ``min_uses``."""
    yearly_counts = find_recurring_phrases(corpus, levels, min_uses, year, texts=True)
    year_sizes = materialize(corpus.lengths(year).drop("texts"))
    return lookup(yearly_counts, year_sizes, year, null_matches=True).select(
        "n",
        "gram",
        year,
        "uses",
        "texts",
        per_million("uses", "nwords").alias("per_million"),
    )


def top_ngrams(
    corpus: Corpus, by: str, levels: Sequence[int] = NGRAM_LEVELS, limit: int = 20
) -> DataFrame:
    """Rank the most frequent n-grams of each length for each value of a field.

    N-grams below a count threshold are pruned at each level. A ranking that still reaches ``limit``
    rows is exact; the others are recomputed with lower thresholds, down to 1 (no pruning). A text
    corpus grouped by an integer field starts at a threshold of 2, with all levels in one shuffle.
    """
    single_shuffle = _get_integral_group_type(corpus, by) is not None
    share = 0 if single_shuffle else _INITIAL_THRESHOLD_SHARE
    initial_threshold = greatest(lit(2), ceil(col("nwords") * share)).alias("floor")
    level_col = explode(lit(list(levels))).alias("n")
    pending = materialize(corpus.lengths(by).select(by, initial_threshold, level_col))
    join_rankings = partial(
        lookup, on=[by, "n"], null_matches=True, small=fits_broadcast(pending)
    )
    results, pending_corpus = [], corpus
    while True:
        if single_shuffle and not results:
            top = _top_recurring_in_texts(corpus, by, levels, limit)
        else:
            top = _top_phrases_above_thresholds(
                pending_corpus, by, levels, pending, limit
            )
        top = materialize(join_rankings(top, pending, how="left_semi"))
        exact = top.where((col("place") == limit) | (col("floor") == 1)).select(by, "n")
        results.append(
            join_rankings(top, exact.distinct(), how="left_semi").drop("floor")
        )
        pending = join_rankings(
            pending.where(col("floor") > 1), exact.distinct(), how="left_anti"
        )
        pending = materialize(
            pending.withColumn("floor", ceil(col("floor") / _THRESHOLD_DIVISOR))
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, results)
        pending_corpus = corpus.among(by, pending.select(by))
        if single_shuffle:
            pending_corpus = replace(
                pending_corpus,
                records=materialize(pending_corpus.records.hint("rebalance")),
            )


def _top_recurring_in_texts(
    corpus: TextCorpus, by: str, levels: Sequence[int], limit: int
) -> DataFrame:
    documents, vocabulary = corpus.in_word_ids(by)
    ngrams = find_frequent_ngrams(
        materialize(documents.toDF("group", "tokens")), levels, 2, leading=limit
    )
    rank = F.rank().over(Window.partitionBy("group", "n").orderBy(desc("uses")))
    ranked = _union_levels(ngrams).where(col("uses") >= 2).withColumn("rank", rank)
    decoded = decode_word_ids(
        ranked.where(col("rank") <= limit), vocabulary, word_columns(max(levels))
    )
    candidates = decoded.withColumn("gram", gram(max(levels)))
    top = top_n_per_group(candidates, ["group", "n"], [desc("uses"), "gram"], limit)
    group_col = col("group").cast(documents.schema[0].dataType).alias(by)
    return top.select(
        group_col, "n", "place", "gram", "uses", "texts", lit(2).alias("floor")
    )


def _top_phrases_above_thresholds(
    corpus: Corpus, by: str, levels: Sequence[int], pending: DataFrame, limit: int
) -> DataFrame:
    [(pending_levels, max_threshold)] = pending.agg(
        collect_set("n"), F.max("floor")
    ).collect()
    should_prune = (max_threshold or 1) > 1
    levels_to_count = sorted(
        [n for n in levels if n <= max(pending_levels)]
        if should_prune
        else pending_levels or levels[:1]
    )
    thresholds = materialize(pending.drop("n").distinct())
    can_broadcast = fits_broadcast(thresholds)
    bloom_filter = NgramBloomFilter()
    rankings = []
    for n in levels_to_count:
        totals = corpus.totals(n, by, texts=True, sieve=bloom_filter)
        frequent = lookup(
            totals, thresholds, by, null_matches=True, small=can_broadcast
        )
        frequent = frequent.where(col("uses") >= col("floor"))
        if should_prune and 1 < n < levels_to_count[-1]:
            frequent = materialize(frequent)
            bloom_filter = bloom_filter.refined(frequent, n)
        candidates = frequent.withColumns({"n": lit(n), "gram": gram(n)})
        ranked = top_n_per_group(candidates, [by], [desc("uses"), "gram"], limit)
        rankings.append(
            ranked.select(by, "n", "place", "gram", "uses", "texts", "floor")
        )
    return reduce(DataFrame.union, rankings)


def phrase_completions(
    corpus: Corpus,
    levels: Sequence[int] = NGRAM_LEVELS[1:],
    min_uses: int = 20,
    limit: int = 5,
) -> DataFrame:
    """Return the most likely next words for each context continued at least ``min_uses`` times.

    Each task computes partial sums and a local top-N per context before the shuffle. A text corpus
    computes all levels in one shuffle. For an index, each level prunes the contexts of the next.
    """
    if isinstance(corpus, TextCorpus) and min(levels) > 1:
        return _find_completions_in_texts(corpus, levels, min_uses, limit)
    bloom_filter = NgramBloomFilter(both_ends=False)
    completions = []
    for n in sorted(levels):
        split_cols = gram(n - 1).alias("context"), col(f"w{n}").alias("next_word")
        next_words = materialize(
            corpus.totals(n, sieve=bloom_filter).select(
                *split_cols, "uses", "fingerprint"
            )
        )
        if n < max(levels):
            bloom_filter = bloom_filter.refined(
                next_words.where(col("uses") >= min_uses), n
            )
        completions.append(next_words.withColumn("n", lit(n)))

    next_words = reduce(DataFrame.union, completions)
    context_totals = next_words.groupBy("context").agg(
        F.sum("uses").alias("context_uses")
    )
    top = top_n_per_group(next_words, ["context"], [desc("uses"), "next_word"], limit)
    probability = (col("uses") / col("context_uses")).alias("probability")
    return top.join(
        context_totals.where(col("context_uses") >= min_uses), "context"
    ).select("n", "context", "place", "next_word", "uses", "context_uses", probability)


def _find_completions_in_texts(
    corpus: TextCorpus, levels: Sequence[int], min_uses: int, limit: int
) -> DataFrame:
    documents, vocabulary = corpus.in_word_ids(alphabetical=True)
    next_words = top_next_words(materialize(documents), levels, min_uses, limit)
    renamed = {
        n: df.withColumnRenamed(f"w{n}", "next_word") for n, df in next_words.items()
    }
    context_length = max(levels) - 1
    return decode_word_ids(
        _union_levels(renamed), vocabulary, [*word_columns(context_length), "next_word"]
    ).select(
        "n",
        gram(context_length).alias("context"),
        col("place").cast("int"),
        "next_word",
        "uses",
        "context_uses",
        (col("uses") / col("context_uses")).alias("probability"),
    )


def _union_levels(dfs_by_level: Mapping[int, DataFrame]) -> DataFrame:
    dfs = (df.withColumn("n", lit(n)) for n, df in dfs_by_level.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def count_word_pairs(corpus: Corpus, min_uses: int, texts: bool = False) -> DataFrame:
    """Return bigrams occurring at least ``min_uses`` times, with marginal totals over all bigrams.

    ``first_uses`` counts the bigrams that start with ``word1``, ``second_uses`` those that end with
    ``word2``, and ``all_uses`` all bigrams. These totals include bigrams below ``min_uses``.
    """
    pairs = corpus.totals(2, texts=texts).withColumnsRenamed(
        {"w1": "word1", "w2": "word2"}
    )
    pairs = materialize(pairs)
    exploded = pairs.select(
        "uses", posexplode(array("word1", "word2")).alias("end", "word")
    )
    sums = (
        total(when(col("end") == pos, col("uses"))).alias(f"at{pos}") for pos in (0, 1)
    )
    marginals = materialize(exploded.groupBy("word").agg(*sums))
    can_broadcast = fits_broadcast(marginals)
    frequent = pairs.where(col("uses") >= min_uses)
    for join_key, sum_col, alias in (
        ("word1", "at0", "first_uses"),
        ("word2", "at1", "second_uses"),
    ):
        frequent = lookup(
            frequent,
            marginals.select("word", sum_col).toDF(join_key, alias),
            join_key,
            small=can_broadcast,
        )
    return frequent.withColumn("all_uses", marginals.agg(F.sum("at0")).scalar())


def collocations(corpus: Corpus, min_uses: int = 5) -> DataFrame:
    """Score bigrams by pointwise mutual information (in bits) and the Dice coefficient."""
    uses, first_uses, second_uses = (
        col(name).cast("double") for name in ("uses", "first_uses", "second_uses")
    )
    return count_word_pairs(corpus, min_uses, texts=True).select(
        "word1",
        "word2",
        "uses",
        "texts",
        log2(uses * col("all_uses") / (first_uses * second_uses)).alias("pmi"),
        (2 * uses / (first_uses + second_uses)).alias("dice"),
    )


def vocabulary_growth(
    corpus: Corpus, year: str, levels: Sequence[int] = NGRAM_LEVELS
) -> DataFrame:
    """Count distinct, first-seen and last-seen n-grams per length and year.

    Only recurring n-grams are tracked individually. Each remaining occurrence is a singleton
    n-gram, which is both first seen and last seen in its year.
    """
    corpus = filter_plausible_years(corpus, year)
    recurring = find_recurring_phrases(corpus, levels, 2, year)
    recurring_stats = recurring.groupBy("n", year).agg(
        F.sum("uses").alias("recurring_uses"),
        count("*").alias("distinct_grams"),
        count_if(col(year) == col("first")).alias("new_grams"),
        count_if(col(year) == col("last")).alias("last_seen_grams"),
    )
    yearly = (
        corpus.runs(levels, year).join(recurring_stats, ["n", year], "left").fillna(0)
    )
    singletons = col("uses") - col("recurring_uses")
    counts = yearly.withColumns(
        {
            name: col(name) + singletons
            for name in ("distinct_grams", "new_grams", "last_seen_grams")
        }
    )
    running_total = F.sum("new_grams").over(Window.partitionBy("n").orderBy(year))
    return counts.drop("recurring_uses").withColumn("grams_so_far", running_total)


def compute_vocabulary_coverage(
    documents: DataFrame,
    sizes: Sequence[int] = WORD_LIST_SIZES,
    levels: Sequence[int] = NGRAM_LEVELS,
) -> DataFrame:
    """Compute the fraction of n-gram occurrences covered by a vocabulary of each size.

    ``documents`` has ``(filename, tokens)``. An n-gram is covered if its rarest word is in the
    vocabulary, so one pass over the frequency ranks handles all sizes and levels.
    """
    documents = materialize(documents)
    vocabulary = build_vocabulary(word_counts(documents), max(sizes))
    oov_rank = lit(max(sizes) + 1)
    ranks = transform("tokens", lambda rank: coalesce(rank, oov_rank)).alias("tokens")
    windows = token_windows(
        encode_tokens(documents, vocabulary, "filename").select(ranks), max(levels)
    )

    max_ranks = [
        when(col(f"w{n}").isNotNull(), greatest("w1", *word_columns(n))).alias(
            f"rarest{n}"
        )
        for n in levels
    ]
    coverage_aggs = [
        struct(
            lit(size).cast("long").alias("cap"),
            lit(n).alias("n"),
            count(f"rarest{n}").alias("runs"),
            count_if(col(f"rarest{n}") <= size).alias("kept_runs"),
        )
        for size in sizes
        for n in levels
    ]
    counts = windows.select(*max_ranks).agg(array(*coverage_aggs).alias("results"))
    return counts.select(inline("results")).withColumn(
        "coverage", try_divide("kept_runs", "runs")
    )
