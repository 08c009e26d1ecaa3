"""Language-model scoring by masked pseudo-likelihood (Salazar et al., 2020).

A small network predicts each token from its left and right context. A document's score is the sum
of these conditional log-probabilities over all of its tokens.

The output layer is a hierarchical softmax over a Huffman tree, so probabilities are exactly
normalized at about a dozen binary decisions per token. Each of the most frequent tokens has its own
leaf and embedding. The remaining (tail) tokens are hashed into classes, each with one leaf and
embedding. A tail token's probability is the class probability times the token's relative frequency
within the class (Goodman, 2001). Tail counts stay in Spark, so the model covers every token in the
corpus regardless of cardinality.

Both vocabulary counting and training use the full corpus. Training runs in rounds over fixed-size
blocks: each block in a round runs SGD from the same weights, and Spark averages the updates.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache, partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfspark.functions.draws import DEFAULT_SEED
from shelfspark.functions.measures import sum_or_zero
from shelfspark.llm.arrays import (
    HashIndex,
    changes,
    raise_malloc_trim_threshold,
    find_runs,
)
from shelfspark.llm.columns import join_lookup, document_key, null_to_empty
from shelfspark.llm.tokens import PIECE_BYTES, token_hashes
from shelfspark.operators.joins import join_dimension
from shelfspark.scratch import materialize, materialize_with_metrics
from shelfspark.session import task_count

_TOKENS_PER_COUNT = 1 << 21
_TOKENS_PER_BATCH = 8192
_SHUFFLE_BUFFER_SIZE = 1 << 17
_BATCH_EXAMPLES = 512
_TOP_NODES = 64
_MAX_TASKS = 1 << 17
_HASHED_TYPES_PER_TASK = 1 << 20
_WEIGHTS_PER_SLICE = 1 << 13
# Pseudo-count shared by all unseen tokens in a class. It is lower than any observed count.
_UNSEEN_COUNT = 0.5
# Spark sums log-probabilities as integer multiples of this unit, so row order can't affect a score.
_NAT_UNIT = 2.0**-26
_BOUNDARY_TOKEN = uuid.uuid4().hex.encode()
(_EDGE_TOKEN,) = token_hashes(_BOUNDARY_TOKEN)
_SCORE_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("log_likelihood", pa.float64()),
        ("token", pa.list_(pa.int64())),
        ("times", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens followed by the tail classes, each with its Huffman path."""

    hashes: HashIndex
    # Per leaf, an unseen token's log-probability within the class, or 0 for a frequent token.
    log_shares: np.ndarray
    path_starts: np.ndarray
    path_lengths: np.ndarray
    # The internal nodes of all paths, concatenated, and the branch taken at each (1 or -1).
    nodes: np.ndarray
    signs: np.ndarray
    # Per internal node, the log-odds of its positive branch in the corpus.
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[int, int], class_counts: list[int]) -> Vocabulary:
        # The tree needs at least two leaves, so add a placeholder token for an empty corpus.
        counts = counts or {0: 1}
        hashes = sorted(counts, key=lambda token: (-counts[token], token))
        class_weights = np.array(class_counts) + _UNSEEN_COUNT
        weights = [*(counts[token] for token in hashes), *class_weights.tolist()]
        heap = [(weight, leaf, [leaf]) for leaf, weight in enumerate(weights)]
        heapq.heapify(heap)
        paths: list[list[int]] = [[] for _ in weights]
        log_odds: list[float] = []
        while len(heap) > 1:
            (w_left, tiebreak, left), (w_right, _, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            for branch_id, leaves in enumerate((left, right), 2 * len(log_odds)):
                for leaf in leaves:
                    paths[leaf].append(branch_id)
            log_odds.append(math.log(w_right / w_left))
            heapq.heappush(heap, (w_left + w_right, tiebreak, left + right))
        lengths = np.array([len(path) for path in paths])
        nodes, branches = np.divmod(
            np.array([b for path in paths for b in path], np.int32), 2
        )
        return cls(
            hashes=HashIndex(np.array(hashes, np.int64)),
            log_shares=np.append(
                np.zeros(len(hashes)), np.log(_UNSEEN_COUNT / class_weights)
            ),
            path_starts=np.cumsum(lengths) - lengths,
            path_lengths=lengths,
            nodes=nodes,
            signs=(2 * branches - 1).astype(np.int8),
            log_odds=np.array(log_odds, np.float32),
        )

    @property
    def classes(self) -> int:
        return self.edge - len(self.hashes)

    @property
    def edge(self) -> int:
        """The padding id for window positions beyond either end of a text."""
        return len(self.path_lengths)

    @cached_property
    def parted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each path into a route through the top (most visited) nodes and a lower part.

        Returns each leaf's route id, each route's signs at the top nodes (0 if off the route), and
        the length of each leaf's lower part. Paths are stored leaf to root, and the first node
        always belongs to the lower part.
        """
        first_top = max(len(self.log_odds) - _TOP_NODES, 0)
        is_top = self.nodes >= first_top
        is_top[self.path_starts] = False
        leaves = np.repeat(np.arange(self.edge), self.path_lengths)[is_top]
        nodes = self.nodes[is_top] - first_top
        branches = self.signs[is_top]
        # The branch taken at a leaf's deepest top node uniquely identifies its route.
        is_deepest = changes(leaves)
        routes = np.zeros(self.edge, np.int16)
        routes[leaves[is_deepest]] = (
            1 + 2 * nodes[is_deepest] + (branches[is_deepest] > 0)
        )
        signs = np.zeros(
            (2 * _TOP_NODES + 1, len(self.log_odds) - first_top), np.float32
        )
        signs[routes[leaves], nodes] = branches
        lower_lengths = self.path_lengths - np.bincount(leaves, minlength=self.edge)
        return routes, signs, lower_lengths.astype(np.int8)

    def encode(self, tokens: np.ndarray) -> np.ndarray:
        """Map token hashes to leaf ids, which also index the embedding table."""
        leaf_ids = self.hashes.find(tokens)
        tail_idx = np.nonzero(leaf_ids == len(self.hashes))
        leaf_ids[tail_idx] += tokens[tail_idx] % self.classes
        return leaf_ids


@dataclass(frozen=True)
class PathMatrices:
    """Per-leaf matrices of the node vectors on its path, signed opposite to the branch taken.

    A single matrix product then evaluates all of a token's decisions. Matrices are stacked by path
    length, and ``places`` holds each leaf's index in its stack. They take about 35 MB at the
    default sizes.
    """

    stacks: dict[int, np.ndarray]
    places: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` context tokens per side, one softsign layer, and tree node vectors.

    The first hidden unit is always 1, so the first entry of a node's vector is its bias.
    """

    vocabulary: Vocabulary
    reach: int
    dimensions: int
    # All layers, flattened into one array for transfer to and from tasks.
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, vocabulary: Vocabulary, reach: int, dimensions: int, seed: int
    ) -> WindowNetwork:
        """Initialize a network that ignores context and predicts the unigram distribution."""
        n_rows = vocabulary.edge + 1 + 2 * reach * dimensions + len(vocabulary.log_odds)
        network = cls(
            vocabulary, reach, dimensions, np.zeros(n_rows * dimensions, np.float32)
        )
        embeddings, hidden_weights, node_weights = network.layers()
        rng = np.random.default_rng(seed)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        node_weights[:, 0] = vocabulary.log_odds
        return network

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = self.weights.reshape(-1, self.dimensions)
        offset = self.vocabulary.edge + 1
        input_dim = 2 * self.reach * self.dimensions
        return (
            rows[:offset],
            rows[offset : offset + input_dim],
            rows[offset + input_dim :],
        )

    def windows(
        self, tokens: np.ndarray, is_boundary: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return a sliding-window view with a row per token: left context, token, right context."""
        padded = np.full(len(tokens) + 2 * self.reach, self.vocabulary.edge)
        padded[self.reach : -self.reach] = self.vocabulary.encode(tokens.view(np.int64))
        padded[self.reach : -self.reach][is_boundary] = self.vocabulary.edge
        shape = len(tokens), 2 * self.reach + 1
        return np.ndarray(shape, padded.dtype, padded, strides=padded.strides * 2)

    def windows_of(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows of all texts, with each window's center token hash and text index."""
        # Separate the texts with a sentinel token that cannot occur in any of them.
        tokens = token_hashes(
            (b" " + (_BOUNDARY_TOKEN + b" ") * self.reach).join(texts)
        )
        is_boundary = tokens == _EDGE_TOKEN
        indices = np.flatnonzero(~is_boundary)
        text_ids = (indices - np.arange(len(indices))) // self.reach
        return (
            self.windows(tokens, is_boundary)[indices],
            tokens.view(np.int64)[indices],
            text_ids,
        )

    def log_likelihood(self, windows: np.ndarray) -> float:
        return float(self.log_probabilities(windows).sum())

    def path_matrices(self) -> PathMatrices:
        """Build the path matrices for scoring from a snapshot of the current node weights."""
        vocabulary = self.vocabulary
        node_weights = self.layers()[2]
        signed = np.concatenate([node_weights, -node_weights])
        signed_idx = vocabulary.nodes + len(node_weights) * (vocabulary.signs > 0)
        stacks = {}
        stack_idx = np.empty(vocabulary.edge, int)
        for length in np.unique(vocabulary.path_lengths).tolist():
            leaves = np.flatnonzero(vocabulary.path_lengths == length)
            paths = signed_idx.take(
                vocabulary.path_starts[leaves, None] + np.arange(length)
            )
            stacks[length], stack_idx[leaves] = signed.take(paths, axis=0), np.arange(
                len(leaves)
            )
        return PathMatrices(stacks, stack_idx)

    def log_probabilities(
        self, windows: np.ndarray, paths: PathMatrices | None = None
    ) -> np.ndarray:
        """Return the log-probability of each center token, treating tail tokens as unseen."""
        vocabulary = self.vocabulary
        paths = paths or self.path_matrices()
        lengths = vocabulary.path_lengths.take(windows[:, self.reach]).astype(np.int8)
        order = np.argsort(lengths, kind="stable")
        windows = windows.take(order, axis=0)
        lengths = lengths.take(order)
        targets, (_, hidden) = windows[:, self.reach], self._hidden(
            self._contexts(windows)
        )
        stack_idx = paths.places.take(targets)
        sorted_logp = vocabulary.log_shares.take(targets)
        for offset, count in zip(*find_runs(changes(lengths))):
            run = slice(offset, offset + count)
            length = int(lengths[offset])
            margins = (
                paths.stacks[length].take(stack_idx[run], axis=0) @ hidden[run, :, None]
            )
            # Multiply the inverse probabilities of a token's decisions, then take a single log.
            inverse_probs = np.exp(margins[:, :, 0]) + 1
            sorted_logp[run] -= np.log(
                inverse_probs.T.astype(float, order="C").prod(axis=0)
            )
        logp = np.empty(len(windows))
        logp[order] = sorted_logp
        return logp

    def score(self, texts: list[bytes], paths: PathMatrices) -> pa.StructArray:
        """Return each text's token count, ``log_likelihood``, and tail tokens with their counts."""
        windows, tokens, text_ids = self.windows_of(texts)
        logp = np.empty(len(windows))
        for offset in range(0, len(windows), _TOKENS_PER_BATCH):
            batch = slice(offset, offset + _TOKENS_PER_BATCH)
            logp[batch] = self.log_probabilities(windows[batch], paths)
        totals = [
            np.bincount(text_ids, weights, len(texts)) for weights in (None, logp)
        ]

        tail = np.flatnonzero(windows[:, self.reach] >= len(self.vocabulary.hashes))
        tail = tail[np.lexsort((tokens[tail], text_ids[tail]))]
        starts, counts = find_runs(changes(text_ids[tail], tokens[tail]))
        offsets = text_ids[tail[starts]].searchsorted(np.arange(len(texts) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (tokens[tail[starts]], counts)
        ]
        return pa.StructArray.from_arrays([*totals, *lists], _SCORE_TYPE.names).cast(
            _SCORE_TYPE
        )

    def learn(self, windows: np.ndarray, rate: float) -> None:
        """Take one gradient ascent step on a mini-batch's log-likelihood."""
        embeddings, hidden_weights, node_weights = self.layers()
        vocabulary, (routes, top_signs, lower_lengths) = (
            self.vocabulary,
            self.vocabulary.parted,
        )
        order, active_counts = _order_by_length_desc(
            lower_lengths.take(windows[:, self.reach])
        )
        windows = windows.take(order, axis=0)
        targets = windows[:, self.reach].copy()
        contexts = self._contexts(windows)
        inputs, hidden = self._hidden(contexts)

        # Half of all decisions are at the top nodes, so batch them as dense matrix products.
        top = node_weights[-top_signs.shape[1] :]
        signs = top_signs.take(routes.take(targets), axis=0)
        on_path = np.abs(signs)
        errors = hidden @ np.divide(top.T, 2, order="C")
        np.tanh(errors, out=errors)
        np.subtract(signs, np.multiply(errors, on_path, out=errors), out=errors)
        hidden_updates = errors @ (rate / 2 * top)
        node_counts = np.maximum(_ones(len(windows)) @ on_path, 1)
        top += (hidden.T @ errors * (rate / 2 / np.sqrt(node_counts))).T

        counts = active_counts.tolist()
        starts = vocabulary.path_starts.take(targets)
        path_idx = np.concatenate([starts[:count] for count in counts])
        path_idx += np.arange(len(active_counts)).repeat(active_counts)
        nodes = vocabulary.nodes.take(path_idx).astype(int)
        signs = vocabulary.signs.take(path_idx)
        vectors = node_weights.take(nodes, axis=0)
        node_inputs = np.concatenate([hidden[:count] for count in counts])
        errors = (
            rate
            / 2
            * (signs - np.tanh((vectors * node_inputs) @ _ones(self.dimensions) / 2))
        )
        _scale_rows(vectors, errors)
        for end, count in zip(accumulate(counts), counts):
            active_updates = hidden_updates[:count]
            active_updates += vectors[end - count : end]

        hidden_updates *= np.square(1 - np.abs(hidden))
        input_updates = (hidden_updates @ hidden_weights.T.copy()).reshape(
            -1, self.dimensions
        )
        _apply_sparse_updates(node_weights, nodes, node_inputs, errors)
        _apply_sparse_updates(embeddings, contexts.ravel(), input_updates)
        hidden_weights += inputs.T @ hidden_updates / math.sqrt(len(windows))

    def _contexts(self, windows: np.ndarray) -> np.ndarray:
        return windows.take(
            [i for i in range(2 * self.reach + 1) if i != self.reach], axis=1
        )

    def _hidden(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embeddings, hidden_weights, _ = self.layers()
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = inputs @ hidden_weights
        hidden /= 1 + np.abs(hidden)
        hidden[:, 0] = 1
        return inputs, hidden


@dataclass(frozen=True)
class LanguageModel:
    """A network, plus the ``token`` and ``count`` of its ``tail_types`` distinct tail tokens."""

    network: WindowNetwork
    tail: DataFrame
    tail_types: int


def fit_language_model(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary_size: int = 1 << 15,
    tail_classes: int = 1 << 13,
    reach: int = 2,
    dimensions: int = 12,
    rounds: int = 4,
    block_tokens: int = 1 << 21,
    epochs: int = 1,
    learning_rate: float = 0.12,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Count every token in ``docs``, and train a model to predict each from its context window.

    The ``vocabulary_size`` most frequent tokens get their own weights, with ties broken by lowest
    hash. All other tokens keep their own counts but share the weights of up to ``tail_classes``
    classes.

    Each epoch splits the documents across ``rounds`` rounds. Documents are hash-partitioned by id
    and text into blocks of at most about ``block_tokens`` tokens, so the model depends only on the
    rows and the seed, not on the number of partitions or tasks. Null and empty texts contribute
    nothing, and duplicate rows count each time. With an empty corpus, all tokens are equally
    likely. Only the network is collected to the driver.
    """
    if (
        min(vocabulary_size, tail_classes, reach, rounds, block_tokens) < 1
        or dimensions % 2
    ):
        raise ValueError("all sizes and counts must be at least 1, and dimensions even")
    text = null_to_empty(text_column).cast("binary").alias("text")
    vocabulary, tail, tail_types, n_tokens = _build_vocabulary(
        docs.select(text), vocabulary_size, tail_classes
    )
    n_blocks = n_tokens // (rounds * block_tokens) + 1
    texts = docs.select(
        text, F.xxhash64(id_column, text_column, F.lit(seed)).alias("draw")
    )
    bucket = F.pmod("draw", F.lit(rounds * n_blocks))
    texts = texts.withColumn("block", F.floor(bucket / rounds).cast("int"))
    network = WindowNetwork.untrained(vocabulary, reach, dimensions, seed)
    for round_idx in range(rounds * epochs):
        round_texts = texts.where(bucket % rounds == round_idx % rounds)
        partitioned = round_texts.repartitionById(min(n_blocks, _MAX_TASKS), "block")
        sorted_texts = partitioned.sortWithinPartitions("block", "draw")
        rate = learning_rate * (1 - round_idx / (rounds * epochs))
        train = partial(
            _train_partition, start=network, rate=rate, seed=(seed, round_idx)
        )
        updates = sorted_texts.mapInArrow(
            train, "first long, examples long, step binary"
        )
        network = replace(
            network,
            weights=network.weights + _average_updates(updates, network.weights),
        )
    return LanguageModel(network, tail, tail_types)


def score_pseudo_likelihood(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` in nats, and ``pseudo_perplexity`` per token.

    A token is a lower-cased word or a run of symbols. A null, empty or blank text has no tokens, a
    log-likelihood of 0 and a null perplexity. Every row is scored on its own text, even if its id
    is null or duplicated. Other columns pass through. Only the hashes of each text's distinct tail
    tokens are shuffled; the text itself is shuffled only if it is used downstream.
    """
    key = document_key(id_column, text_column)
    network = model.network

    def score_batch(texts):
        raise_malloc_trim_threshold()
        chunks = _chunk_texts(text.as_py() for text in texts)
        paths = network.path_matrices()
        return pa.concat_arrays([network.score(chunk, paths) for chunk in chunks])

    score = F.arrow_udf(score_batch, from_arrow_type(_SCORE_TYPE))(
        null_to_empty(text_column).cast("binary")
    )
    scores = docs.select(key.alias("key"), score.alias("score")).select(
        "key", "score.*"
    )
    scores = materialize(
        scores.withColumn("row", F.monotonically_increasing_id()), columnar=True
    )

    # The network scored every tail token as unseen. Correct those in the corpus by their counts.
    occurrences = scores.select("row", F.inline(F.arrays_zip("token", "times")))
    # If each tail partition fits in a hash table, a hash join avoids sorting the much larger side.
    use_hash_join = model.tail_types <= _HASHED_TYPES_PER_TASK * task_count(
        docs.sparkSession
    )
    tail = model.tail.hint("shuffle_hash") if use_hash_join else model.tail
    matched = join_dimension(
        occurrences, tail, "token", spread_by="row", at_most=model.tail_types
    )
    correction = (F.log(F.col("count") / _UNSEEN_COUNT) / _NAT_UNIT).cast("long")
    corrections = matched.groupBy("row").agg(
        F.sum(F.col("times") * correction).alias("gain")
    )
    corrected = F.col("log_likelihood") + F.coalesce("gain", F.lit(0)) * _NAT_UNIT
    by_key = scores.join(corrections, "row", "left").groupBy("key")
    doc_scores = by_key.agg(
        F.max("n_tokens").alias("tokens"), F.max(corrected).alias("likelihood")
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "n_tokens": match["tokens"],
            "pseudo_log_likelihood": match["likelihood"],
            "pseudo_perplexity": F.exp(
                F.try_divide(-match["likelihood"], match["tokens"])
            ),
        }

    return join_lookup(docs, key, doc_scores, build_output_columns)


def _iter_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (text.as_py() for batch in batches for text in batch[0])


def _chunk_texts(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Group consecutive texts into chunks, which halves the processing time for short texts."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > PIECE_BYTES // 2:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text) + 4 * len(_BOUNDARY_TOKEN)
    yield chunk


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate arrays into batches of at least ``min_rows`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= min_rows:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def _build_vocabulary(
    texts: DataFrame, size: int, n_classes: int
) -> tuple[Vocabulary, DataFrame, int, int]:
    """Return the vocabulary, tail token counts, number of distinct tail tokens and total tokens."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(b" ".join, _chunk_texts(_iter_texts(batches)))
        for hashes in _rebatch_arrays(map(token_hashes, chunks), _TOKENS_PER_COUNT):
            tokens, counts = np.unique(hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"token": tokens, "count": counts})

    counts = texts.mapInArrow(count_tokens, "token long, count long")
    counts = counts.groupBy("token").agg(F.sum("count").alias("count"))
    metrics = {"types": F.count("*"), "tokens": sum_or_zero("count")}
    counts, stats = materialize_with_metrics(counts, columnar=True, **metrics)
    # Every task sends its own top-k list, so first filter out tokens too rare to qualify.
    bins = counts.groupBy(F.floor(F.log2("count")).alias("band")).count().collect()
    cumulative = accumulate(n for _, n in sorted(bins, reverse=True))
    cutoffs = (
        band
        for (band, _), n in zip(sorted(bins, reverse=True), cumulative)
        if n >= size
    )
    candidates = counts.where(F.floor(F.log2("count")) >= next(cutoffs, 0))
    top_counts = dict(candidates.orderBy(F.desc("count"), "token").take(size))
    last_token, last_count = next(reversed(top_counts.items()), (0, 0))
    loses_tiebreak = (F.col("count") == last_count) & (F.col("token") > last_token)
    tail = counts.where((F.col("count") < last_count) | loses_tiebreak)
    tail_types = stats["types"] - len(top_counts)
    n_classes = max(1, min(n_classes, tail_types))
    totals = dict(
        tail.groupBy(F.pmod("token", F.lit(n_classes))).sum("count").collect()
    )
    class_counts = [totals.get(class_id, 0) for class_id in range(n_classes)]
    return (
        Vocabulary.from_counts(top_counts, class_counts),
        tail,
        tail_types,
        stats["tokens"],
    )


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    start: WindowNetwork,
    rate: float,
    seed: tuple[int, int],
) -> Iterator[pa.RecordBatch]:
    """Run SGD on each block in a partition, and yield its weight deltas in slices."""
    raise_malloc_trim_threshold()
    rows = (
        row
        for batch in batches
        for row in zip(batch["block"].to_pylist(), batch["text"])
    )
    for block_id, block_rows in groupby(rows, itemgetter(0)):
        texts = (text.as_py() for _, text in block_rows)
        yield from _train_block(
            texts, start, rate, np.random.default_rng([*seed, block_id])
        )


def _train_block(
    texts: Iterable[bytes], start: WindowNetwork, rate: float, rng: np.random.Generator
) -> Iterator[pa.RecordBatch]:
    # An unpickled array has its own dtype instance, which makes np.add.at ten times slower.
    network = replace(start, weights=start.weights.view(np.float32).copy())
    chunks = (network.windows_of(chunk)[0] for chunk in _chunk_texts(texts))
    n_examples = 0
    for windows in _rebatch_arrays(chunks, _SHUFFLE_BUFFER_SIZE):
        order = rng.permutation(len(windows))
        for offset in range(0, len(order), _BATCH_EXAMPLES):
            network.learn(
                windows.take(order[offset : offset + _BATCH_EXAMPLES], axis=0), rate
            )
        n_examples += len(windows)
    if n_examples:
        delta = (network.weights - start.weights).astype(np.float16)
        offsets = range(0, len(delta), _WEIGHTS_PER_SLICE)
        slices = [
            delta[offset : offset + _WEIGHTS_PER_SLICE].tobytes() for offset in offsets
        ]
        counts = [n_examples] * len(slices)
        yield pa.record_batch({"first": offsets, "examples": counts, "step": slices})


def _average_updates(updates: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Average the weight deltas, weighted by example count, using a running sum per slice."""

    def average_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple] = {}
        for batch in batches:
            for offset, n, delta in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                weighted_delta = n * np.frombuffer(delta.as_py(), np.float16).astype(
                    float
                )
                count, total = sums.get(offset, (0, 0))
                sums[offset] = count + n, total + weighted_delta
        for offset, (count, total) in sums.items():
            yield pa.record_batch(
                {"first": [offset], "mean": [(total / count).tobytes()]}
            )

    mean = np.zeros_like(weights)
    averaged = updates.repartition("first").mapInArrow(
        average_slices, "first long, mean binary"
    )
    for offset, values in averaged.collect():
        mean[offset : offset + _WEIGHTS_PER_SLICE] = np.frombuffer(values)
    return mean


def _order_by_length_desc(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort paths longest first, and the number of paths active at each step."""
    order = np.argsort(-lengths.astype(np.int8), kind="stable")
    return order, len(lengths) - np.bincount(lengths).cumsum()[:-1]


@lru_cache(maxsize=8)
def _ones(*shape: int) -> np.ndarray:
    return np.ones(shape, np.float32)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> None:
    """Compute ``rows *= factors[:, None]`` without NumPy's short broadcast loop for each row."""
    rows *= np.dot(factors[:, None], _ones(1, rows.shape[1]))


def _apply_sparse_updates(
    table: np.ndarray, rows: np.ndarray, updates: np.ndarray, factors=1
) -> None:
    """Scatter-add updates, scaled by 1/sqrt(updates per row) so frequent rows don't overshoot.

    ``updates`` is modified in place.
    """
    row_counts = np.empty(len(table), np.float32)
    row_counts[rows] = 0
    np.add.at(row_counts, rows, np.float32(1))
    _scale_rows(updates, factors / np.sqrt(row_counts.take(rows)))
    # View the weights as complex numbers to add two at a time.
    flat_table = table.view(np.complex64).ravel()
    columns = updates.view(np.complex64).T
    row_starts = rows * len(columns)
    for offset, column in enumerate(columns):
        np.add.at(flat_table[offset:], row_starts, column)
