"""A distributed, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Training converts n-gram counts into one weight per n-gram: its log gain over backing off, plus the log
backoff that it applies to the next token (following Heafield, Koehn and Lavie, 2012). A text's
log-probability is then the sum of the weights of all its n-grams, which are looked up by joining with the
sharded weight table. Unseen n-grams contribute 0.

The vocabulary includes every training token, with ids assigned in descending order of frequency. An n-gram is
a row of those ids, last token first, zero-padded for missing history. N-grams are sharded by their last two
tokens (Brants et al., 2007), so one lookup fetches the weights of all suffixes except the unigram.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.llm import ngrams
from lodgestar.llm.arrays import compress, distinct, decompress, iter_text_slices
from lodgestar.llm.corpus import doc_id, text_digest, text_or_empty
from lodgestar.llm.jobs import Batches, map_batches, scratch_space
from lodgestar.llm.ngrams import (
    PAYLOAD_SCHEMA,
    WORD_ID_DTYPE,
    to_payload_batch,
    partition_ngrams,
    ngram_dtype,
    make_ngram_records,
    assign_shards,
    aggregate_ngrams,
    deserialize_ngrams,
)
from lodgestar.llm.token_blocks import (
    WordLookup,
    iter_rows,
    build_token_blocks,
    with_word_values,
)
from lodgestar.llm.vocabulary import BEGIN, CLASS_MASK, END, RESERVED_IDS, STUTTER
from lodgestar.operators.aggregates import union_all
from lodgestar.operators.numbering import add_row_numbers
from lodgestar.session import spool

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Weights are quantized to multiples of 1 / WEIGHT_SCALE for compact storage and exact sums.
WEIGHT_SCALE = 1024
SHARD_NGRAMS = 250_000
# A shard has far fewer words than n-grams, so one task can aggregate the words of this many shards.
SHARDS_PER_WORD_SHARD = 8
# Shards are replicated so that each replica serves at most this many blocks' worth of lookup requests.
BLOCKS_PER_TASK = 8
# A task holds several 8-byte keys for each token of its block, many times the size of the text.
BLOCK_BYTES = 8 * 2**20
# N-grams take several times the space of their text. They are shuffled in up to this many passes, each of
# which frees its disk space before the next.
PASSES = 4
# Computing weights shuffles each training n-gram only once, so fewer passes fit in the same disk space.
SCORING_PASSES = 2


@dataclass(frozen=True)
class KneserNeyModel:
    """A model over ``words`` distinct tokens, stored as two materialized tables.

    ``vocabulary`` holds the ``id`` and ``weight`` of each ``word``. ``weights`` holds the higher-order n-grams,
    partitioned into ``shards`` shards with one row per non-empty shard.
    """

    order: int
    words: int
    shards: int
    vocabulary: DataFrame
    weights: DataFrame


class _NgramCounts(NamedTuple):
    """Materialized counts for n-grams of one length, with the ``discounts`` for counts of 0, 1, 2 and 3+."""

    length: int
    table: DataFrame
    discounts: np.ndarray


def train(training_docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train an unpruned model on the full ``text`` of every row, treating null as empty.

    Stutter tokens are skipped, so the model assigns minimal probability to long runs of a repeated word.
    With no training text, the distribution over tokens is uniform.
    """
    if order < 1:
        raise ValueError("n-grams need at least one token")
    spark = training_docs.sparkSession
    with scratch_space(spark) as persist:
        with scratch_space(spark) as persist_counts:
            blocks = build_token_blocks(training_docs, BLOCK_BYTES)
            block_count, position_count = blocks.agg(
                F.count("*"), F.sum("positions")
            ).first()
            num_shards = math.ceil((position_count or 1) / SHARD_NGRAMS)
            word_ids = persist_counts(_assign_word_ids(blocks))
            vocab_size = word_ids.count() - RESERVED_IDS
            if vocab_size + RESERVED_IDS > np.iinfo(WORD_ID_DTYPE).max:
                raise ValueError(
                    "the trusted text has more distinct tokens than there are ids"
                )
            encoded_blocks = spool(
                with_word_values(
                    blocks,
                    word_ids,
                    WordLookup.sized(vocab_size, block_count, id=WORD_ID_DTYPE),
                )
            )
            raw_counts = persist_counts(
                _count_ngrams(encoded_blocks, order, num_shards)
            )
        unigram_counts, ngram_counts = _compute_adjusted_counts(
            raw_counts, order, num_shards
        )
        unigrams = spool(
            _compute_unigram_weights(
                spool(
                    _with_word_counts(
                        word_ids, unigram_counts, ngram_counts, num_shards
                    )
                ),
                vocab_size,
            )
        )
        vocabulary = persist(unigrams.select("word", "id", "weight"))
        weights = union_all(
            map(
                persist,
                _compute_ngram_weights(ngram_counts, unigrams, vocab_size, num_shards),
            )
        )
    return KneserNeyModel(order, vocab_size, num_shards, vocabulary, weights)


def compute_perplexities(
    docs: DataFrame,
    model: KneserNeyModel,
    carry: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, the ``carry`` columns, ``n_tokens`` and ``perplexity`` for each row.

    The end-of-text token is also scored, so a null or empty text has 0 tokens and a finite perplexity.
    """
    num_passes = min(model.shards, PASSES)
    assigned_pass = F.pmod(F.xxhash64(doc_id(), text_or_empty()), num_passes)
    scored_dfs = []
    for pass_index in range(num_passes):
        with scratch_space(docs.sparkSession) as persist:
            scored_dfs.append(
                persist(
                    _scored(
                        docs.filter(assigned_pass == pass_index),
                        model,
                        carry,
                        block_bytes,
                    )
                )
            )
    return union_all(scored_dfs)


def _scored(
    docs: DataFrame, model: KneserNeyModel, carry: Sequence[Column], block_bytes: int
) -> DataFrame:
    order, num_shards, carry = (
        model.order,
        model.shards,
        [doc_id(), text_digest(), *carry],
    )
    with scratch_space(docs.sparkSession) as persist:
        blocks = build_token_blocks(docs, block_bytes, carry)
        block_count = blocks.count()
        lookup = WordLookup.sized(
            model.words, block_count, id=WORD_ID_DTYPE, weight=np.int32
        )
        blocks = persist(with_word_values(blocks, model.vocabulary, lookup))
    num_replicas = math.ceil(block_count / (num_shards * BLOCKS_PER_TASK)) or 1

    def decode_tokens(words: bytes, codes: bytes) -> np.ndarray:
        return decompress(words, lookup.kind).take(decompress(codes, np.int32))

    def build_requests(batches: Batches) -> Batches:
        for block_id, words, codes in iter_rows(batches):
            unique_ngrams, _ = ngrams.count_distinct_rows(
                _extract_ngrams(decode_tokens(words, codes)["id"], order)
            )
            yield to_payload_batch(
                partition_ngrams(
                    make_ngram_records(unique_ngrams),
                    assign_shards(unique_ngrams[:, :2], num_shards),
                ),
                block_id,
            )

    def look_up_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
        model_ngrams, _ = deserialize_ngrams(
            shard["parcel"].to_pylist(), ngram_dtype(order, weight=np.int32)
        )
        responses = []
        for payloads in iter_text_slices(requests["parcel"].combine_chunks()):
            query_ngrams, offsets = deserialize_ngrams(
                payloads.to_pylist(), ngram_dtype(order)
            )
            weights = _score_ngrams(query_ngrams["ids"], model_ngrams)
            responses += [
                compress(weights[start:end]) for start, end in pairwise(offsets)
            ]
        return ngrams.returned(requests, responses)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = decode_tokens(block["words"][0].as_py(), block["codes"][0].as_py())
        ngram_ids = _extract_ngrams(tokens["id"], order)
        sort_indices, group_starts = ngrams.group(ngram_ids)
        shard_ids = assign_shards(ngram_ids[:, :2], num_shards)[
            sort_indices[group_starts]
        ]
        shard_weights = [
            decompress(payload, np.int32)
            for payload in responses.sort_by("sender")["parcel"].to_pylist()
        ]
        weights = np.empty(len(shard_ids), np.int32)
        position_weights = np.empty(len(tokens), np.int32)
        weights[np.argsort(shard_ids, kind="stable")] = np.concatenate(shard_weights)
        position_weights[sort_indices] = weights.repeat(
            np.diff(group_starts, append=len(tokens))
        )
        doc_starts = np.flatnonzero(tokens["id"] == BEGIN)
        prediction_counts = np.diff(doc_starts, append=len(tokens)) - 1
        log_probabilities = (
            np.add.reduceat(
                position_weights + tokens["weight"], doc_starts, dtype=np.int64
            )
            / WEIGHT_SCALE
        )
        result = pa.Table.from_struct_array(block["carried"][0].values).append_column(
            "n_tokens", [prediction_counts - 1]
        )
        return result.append_column(
            "perplexity", [np.exp(-log_probabilities / prediction_counts)]
        )

    requests_df = map_batches(
        blocks.select("block", "words", "codes"), build_requests, PAYLOAD_SCHEMA
    )
    # Unlike a join, a cogroup doesn't widen key types: an int and a long of equal value would hash differently.
    salted_requests_df = requests_df.withColumn(
        "replica", F.pmod(F.xxhash64("sender"), num_replicas).cast("int")
    )
    replica_ids = F.explode(
        F.sequence(F.lit(0), F.lit(num_replicas - 1)).cast("array<int>")
    ).alias("replica")
    by_replica = salted_requests_df.groupBy("receiver", "replica").cogroup(
        model.weights.select("*", replica_ids).groupBy("receiver", "replica")
    )
    responses_df = spool(by_replica.applyInArrow(look_up_weights, PAYLOAD_SCHEMA))
    carry_schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in docs.select(*carry).dtypes
    )
    by_block = blocks.groupBy("block").cogroup(responses_df.groupBy("receiver"))
    return by_block.applyInArrow(
        score_block, f"{carry_schema}, n_tokens long, perplexity double"
    )


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    counts_of_counts = (n1, n2, n3, n4)
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    base_discount = n1 / (n1 + 2 * n2)
    estimates = tuple(
        count
        - (count + 1)
        * base_discount
        * counts_of_counts[count]
        / counts_of_counts[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _is_word() -> Column:
    return ~F.col("word").between(0, RESERVED_IDS - 1)


def _assign_word_ids(blocks: DataFrame) -> DataFrame:
    """Assign an ``id`` to each ``word``, including reserved ones. Frequent words get small ids to save space."""

    def count_words(batches: Batches) -> Batches:
        for words, codes in iter_rows(batches):
            words = decompress(words, np.int64)
            yield pa.record_batch(
                {
                    "word": words,
                    "count": np.bincount(
                        decompress(codes, np.int32), minlength=len(words)
                    ),
                }
            )

    partial_counts = map_batches(
        blocks.select("words", "codes"), count_words, "word long, count long"
    )
    word_counts = spool(
        partial_counts.filter(_is_word())
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    reserved_ids = blocks.sparkSession.range(RESERVED_IDS, numPartitions=1).selectExpr(
        "id AS word", "id"
    )
    return (
        add_row_numbers(word_counts, [F.desc("count"), "word"], "id", RESERVED_IDS)
        .drop("count")
        .union(reserved_ids)
    )


def _extract_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token position. Each text must start with a ``BEGIN`` marker."""
    columns = np.empty((order, len(tokens)), WORD_ID_DTYPE)
    doc_starts = np.flatnonzero(tokens == BEGIN)
    columns[0] = tokens
    for current, lagged in pairwise(columns):
        lagged[1:] = current[:-1]
        lagged[doc_starts] = 0
    return columns.T


def _count_dtype(length: int) -> np.dtype:
    return ngram_dtype(length, count=np.int64)


def _partition_for_counting(
    records: np.ndarray, sender: int, num_shards: int
) -> pa.RecordBatch:
    """Partition n-grams by context. Unigrams and bigrams use all their ids, as single-word contexts cause skew."""
    ids = records["ids"]
    num_shards = (
        num_shards
        if ids.shape[1] > 1
        else math.ceil(num_shards / SHARDS_PER_WORD_SHARD)
    )
    return to_payload_batch(
        partition_ngrams(
            records, assign_shards(ids[:, 1:] if ids.shape[1] > 2 else ids, num_shards)
        ),
        sender,
    )


def _count_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count the longest n-gram ending at each predicted token."""

    def count_per_block(batches: Batches) -> Batches:
        for block_id, words, codes in iter_rows(batches):
            tokens = decompress(words, WORD_ID_DTYPE)[decompress(codes, np.int32)]
            ids, counts = ngrams.count_distinct_rows(
                _extract_ngrams(tokens[tokens != STUTTER], order)
            )
            yield _partition_for_counting(
                make_ngram_records(ids, count=counts).compress(ids[:, 0] != BEGIN),
                block_id,
                num_shards,
            )

    return ngrams.aggregate_shards(
        map_batches(
            blocks.select("block", "words", "codes"), count_per_block, PAYLOAD_SCHEMA
        ),
        _count_dtype(order),
    )


def _compute_adjusted_counts(
    seen: DataFrame, order: int, num_shards: int
) -> tuple[DataFrame, list[_NgramCounts]]:
    """Return the unigram count table and the counts for each higher order, in ascending order.

    All but the highest order use continuation counts (the number of distinct preceding words). N-grams at the
    start of a text have no predecessors, so they pass through the higher-order tables with their raw count.
    """
    count_columns = ["once", "twice", "thrice", "four_times"]

    def count_suffixes(shard_id: int, records: np.ndarray) -> Batches:
        counts = np.where(records["ids"][:, -1] == 0, records["count"], 1)
        yield _partition_for_counting(
            aggregate_ngrams(make_ngram_records(records["ids"][:, :-1], count=counts)),
            shard_id,
            num_shards,
        )

    def compute_counts_of_counts(_: int, records: np.ndarray) -> Batches:
        histogram = np.bincount(
            np.minimum(records["count"][records["ids"][:, -1] != 0], 5), minlength=5
        )
        yield pa.record_batch(list(histogram[1:5, None]), count_columns)

    table, ngram_counts = seen, []
    for length in range(order, 1, -1):
        counts_of_counts = ngrams.map_shards(
            table,
            _count_dtype(length),
            compute_counts_of_counts,
            ", ".join(f"{name} long" for name in count_columns),
        )
        ngram_counts.insert(
            0,
            _NgramCounts(
                length,
                table,
                np.array([0, *discounts(*counts_of_counts.groupBy().sum().first())]),
            ),
        )
        table = spool(
            ngrams.aggregate_shards(
                ngrams.map_shards(table, _count_dtype(length), count_suffixes),
                _count_dtype(length - 1),
            )
        )
    return table, ngram_counts


def _compute_unigram_weights(df: DataFrame, words: int) -> DataFrame:
    """Replace each word's ``count`` with its ``weight`` and ``lower``, the probability that bigrams back off to.

    As in Good-Turing estimation, the count for each class of unseen tokens is its number of singleton words.
    """
    singletons = df.filter(_is_word()).filter("count = 1")
    singletons_by_class = dict(
        singletons.groupBy(F.col("word").bitwiseAND(CLASS_MASK)).count().collect()
    )
    class_count = F.when(
        ~_is_word(),
        F.lit(
            [singletons_by_class.get(class_id, 0) for class_id in range(RESERVED_IDS)]
        )[F.col("id").cast("int")],
    )
    df = df.withColumn("count", F.zeroifnull("count") + F.zeroifnull(class_count))
    count = F.col("count")

    d1, d2, d3_plus = discounts(
        *df.agg(*(F.count_if(count == frequency) for frequency in (1, 2, 3, 4))).first()
    )
    discount = (
        F.when(count > 2, d3_plus)
        .when(count == 2, d2)
        .when(count == 1, d1)
        .otherwise(0.0)
    )
    total_count, total_discount = map(
        F.lit, df.agg(F.sum(count), F.sum(discount)).first()
    )
    surplus = F.zeroifnull(F.try_divide(count - discount, total_discount)).cast("float")
    probability = F.coalesce(F.try_divide(total_discount, total_count), F.lit(1.0)) * (
        surplus + 1 / (words + RESERVED_IDS - END)
    )
    # Surprisal of a specific token given its class. Without this penalty, gibberish would have low perplexity.
    oov_penalty = F.when(
        F.col("id").between(STUTTER, RESERVED_IDS - 1), math.log1p(words)
    ).otherwise(0.0)
    log_probability = F.when(
        F.col("id") >= END,
        F.least(F.log(probability) - oov_penalty, F.lit(-1 / WEIGHT_SCALE)),
    )
    weight = sum(
        F.zeroifnull(F.rint(term * WEIGHT_SCALE)).cast("int")
        for term in (log_probability, F.expr("ln(spared / total)"))
    )
    lower_order_prob = probability.cast("float").alias("lower")
    return df.select(
        "word", "id", weight.alias("weight"), lower_order_prob, "total", "spared"
    ).fillna(0)


def _with_word_counts(
    ids: DataFrame,
    unigram_counts: DataFrame,
    ngram_counts: list[_NgramCounts],
    num_shards: int,
) -> DataFrame:
    """Add each word's ``count``, plus the summed counts (``total``) and discounts (``spared``) of bigrams it starts."""
    context_dtype = ngram_dtype(1, total=np.int64, spared=np.float64)

    def unpack_records(_: int, records: np.ndarray) -> Batches:
        values = {name: records[name] for name in records.dtype.names[1:]}
        yield pa.record_batch({"id": records["ids"][:, 0].astype(np.int64), **values})

    unigrams = ngrams.map_shards(
        unigram_counts, _count_dtype(1), unpack_records, "id long, count long"
    )
    dfs = [
        ids,
        unigrams.selectExpr("*", "bigint(NULL) AS total", "double(NULL) AS spared"),
    ]
    if ngram_counts:
        _, bigrams, discount_by_count = ngram_counts[0]

        def aggregate_contexts(shard_id: int, records: np.ndarray) -> Batches:
            discount = discount_by_count.take(records["count"], mode="clip")
            partial_totals = aggregate_ngrams(
                make_ngram_records(
                    records["ids"][:, 1:], total=records["count"], spared=discount
                )
            )
            yield _partition_for_counting(partial_totals, shard_id, num_shards)

        # Materialize the sums, or aggregating and unpacking use two Python workers per task that last the whole session.
        context_totals = spool(
            ngrams.aggregate_shards(
                ngrams.map_shards(bigrams, _count_dtype(2), aggregate_contexts),
                context_dtype,
            )
        )
        dfs.append(
            ngrams.map_shards(
                context_totals,
                context_dtype,
                unpack_records,
                "id long, total long, spared double",
            )
        )
    sums = (F.sum(name).alias(name) for name in ("count", "total", "spared"))
    return union_all(dfs).groupBy("id").agg(F.max("word").alias("word"), *sums)


def _compute_ngram_weights(
    ngram_counts: list[_NgramCounts], unigrams: DataFrame, words: int, num_shards: int
) -> Iterator[DataFrame]:
    """Yield the weight shards for each pass.

    An n-gram's weight is its log gain over backing off to its suffix, plus its log backoff as a context.
    """
    if not ngram_counts:
        yield unigrams.sparkSession.createDataFrame([], PAYLOAD_SCHEMA)
        return
    (_, bigrams, discount_by_count), order, num_passes = (
        ngram_counts[0],
        ngram_counts[-1].length,
        min(num_shards, SCORING_PASSES),
    )
    lookup = WordLookup.sized(
        words,
        num_shards // num_passes,
        lower=np.float32,
        total=np.int64,
        spared=np.float64,
    )

    def build_requests(shard_id: int, records: np.ndarray) -> Batches:
        yield lookup.ask(shard_id, distinct(records["ids"].ravel()))

    def compute_shard_weights(messages: pa.Table) -> pa.Table:
        def filter_by_topic(topic: str) -> pa.Table:
            return messages.filter(pc.equal(messages["topic"], topic))

        def deserialize_topic(topic: str, dtype: np.dtype) -> np.ndarray:
            return deserialize_ngrams(
                filter_by_topic(topic)["parcel"].to_pylist(), dtype
            )[0]

        records = deserialize_topic("bigrams", _count_dtype(2))
        word_ids = distinct(records["ids"].ravel())
        word_stats = lookup.read(word_ids, filter_by_topic("words"))
        target_stats, context_stats = (
            word_stats.take(pc.index_in(column, pa.array(word_ids)).to_numpy())
            for column in records["ids"].T
        )
        surplus = (
            (records["count"] - discount_by_count.take(records["count"], mode="clip"))
            / context_stats["spared"]
        ).astype(np.float32)
        records = make_ngram_records(
            records["ids"],
            surplus=surplus,
            backoff=context_stats["spared"] / context_stats["total"],
        )
        lower_order_prob = target_stats["lower"]
        weight_terms = []
        for length in range(2, order + 1):
            log_gain = _quantize_weights(
                np.log1p(records["surplus"].astype(np.float64) / lower_order_prob)
            )
            weight_terms.append(
                make_ngram_records(_pad_ids(records["ids"], order), weight=log_gain)
            )
            if length < order:
                next_order_records = aggregate_ngrams(
                    deserialize_topic(
                        f"{length + 1}-grams", _probability_dtype(length + 1, order)
                    )
                )
                probability = (
                    records["backoff"] * (records["surplus"] + lower_order_prob)
                ).astype(np.float32)
                records, lower_order_prob = (
                    next_order_records,
                    probability[
                        ngrams.find(records["ids"], next_order_records["ids"][:, :-1])
                    ],
                )
        backoffs = deserialize_topic("backoffs", ngram_dtype(order, weight=np.int32))
        return ngrams.to_shard_row(
            aggregate_ngrams(np.concatenate([*weight_terms, backoffs])),
            messages["receiver"][0].as_py(),
        )

    for pass_index in range(num_passes):
        pass_bigrams = bigrams.filter(F.col("receiver") % num_passes == pass_index)
        responses_df = lookup.answer(
            ngrams.map_shards(pass_bigrams, _count_dtype(2), build_requests),
            unigrams.withColumn("word", F.col("id")),
        )
        dfs = [
            pass_bigrams.withColumn("topic", F.lit("bigrams")),
            responses_df.withColumn("topic", F.lit("words")),
        ]
        dfs += [
            _apply_discounts(
                higher_order_counts,
                order,
                np.arange(num_shards) % num_passes == pass_index,
            )
            for higher_order_counts in ngram_counts[1:]
        ]
        yield union_all(dfs).groupBy("receiver").applyInArrow(
            compute_shard_weights, PAYLOAD_SCHEMA
        )


def _probability_dtype(length: int, order: int) -> np.dtype:
    """Return the record dtype for an n-gram's probability terms.

    The highest order omits the context's ``backoff``, since only suffixes of longer n-grams need a full probability.
    """
    return ngram_dtype(
        length,
        surplus=np.float32,
        **({"backoff": np.float64} if length < order else {}),
    )


def _apply_discounts(
    ngram_counts: _NgramCounts, order: int, shard_mask: np.ndarray
) -> DataFrame:
    """Compute each context's ``backoff`` mass and each n-gram's ``surplus`` (discounted probability / backoff).

    Both are routed to their model shards, limited to the shards selected by ``shard_mask``.
    """
    length, table, discount_by_count = ngram_counts

    def discount_shard(shard_id: int, records: np.ndarray) -> Batches:
        records = records.compress(records["ids"][:, -1] != 0)
        ids = records["ids"]
        counts = records["count"]
        discount = discount_by_count.take(records["count"], mode="clip")
        sort_indices, group_starts = ngrams.group(ids[:, 1:])
        context_index = np.empty(len(records), np.int64)
        context_index[sort_indices] = np.arange(len(group_starts)).repeat(
            np.diff(group_starts, append=len(records))
        )
        total_discount = np.bincount(context_index, discount)
        backoff = total_discount / np.bincount(context_index, counts)

        indices = np.flatnonzero(shard_mask[assign_shards(ids[:, :2], len(shard_mask))])
        values = {
            "surplus": (
                (counts[indices] - discount[indices])
                / total_discount[context_index[indices]]
            ).astype(np.float32)
        }
        discounted_records = make_ngram_records(
            ids[indices],
            **values,
            **({"backoff": backoff[context_index[indices]]} if length < order else {}),
        )
        contexts = records.take(sort_indices[group_starts])["ids"][:, 1:]
        indices = np.flatnonzero(
            shard_mask[assign_shards(contexts[:, :2], len(shard_mask))]
        )
        backoffs = make_ngram_records(
            _pad_ids(contexts[indices], order),
            weight=_quantize_weights(np.log(backoff[indices])),
        )
        for topic, topic_records in (
            (f"{length}-grams", discounted_records),
            ("backoffs", backoffs),
        ):
            yield to_payload_batch(
                partition_ngrams(
                    topic_records,
                    assign_shards(topic_records["ids"][:, :2], len(shard_mask)),
                ),
                shard_id,
                topic,
            )

    return ngrams.map_shards(table, _count_dtype(length), discount_shard)


def _pad_ids(ids: np.ndarray, order: int) -> np.ndarray:
    return np.pad(ids, ((0, 0), (0, order - ids.shape[1])))


def _quantize_weights(log_weights: np.ndarray) -> np.ndarray:
    return np.rint(log_weights * WEIGHT_SCALE).astype(np.int32)


def _score_ngrams(query_ids: np.ndarray, model_ngrams: np.ndarray) -> np.ndarray:
    """Sum the weights in ``model_ngrams`` for each queried n-gram and its suffixes."""
    lengths = sum((column != 0).view(np.uint8) for column in model_ngrams["ids"].T)
    totals = np.zeros(len(query_ids), np.int32)
    for length, (query_indices, model_indices) in enumerate(
        ngrams.iter_prefix_matches(model_ngrams["ids"], query_ids), 2
    ):
        totals[query_indices] += model_ngrams["weight"].take(model_indices) * (
            lengths.take(model_indices) == length
        )
    return totals
