"""Document quality scoring with a k-nearest-neighbours classifier in a latent semantic (LSA) space."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import to_binary_array, rebatch_by_text_size, flatten_bytes
from shoptrail.llm.corpus import select_id_and_text, sample_labelled_documents
from shoptrail.llm.text_statistics import find_repeated_windows
from shoptrail.llm.words import CPU_CACHE_BATCH_BYTES, WordSequence, hash_to_bucket
from shoptrail.session import ship_library
from shoptrail.sources.tables import read_table

# Feature hashing bucket counts for words, word shapes, and the shape of the first word of a repeated phrase.
WORD_TERMS = 480
SHAPE_TERMS = 512
REPEAT_TERMS = 32
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + REPEAT_TERMS
PHRASE_WORDS = 4

# Documents per block. Bounds the size of the document-by-example similarity matrix held in memory.
BLOCK_ROWS = 256

# Latent vectors are quantised to this many steps per unit. Their dot products then have no rounding error,
# so identical texts get identical cosine similarities regardless of their position in a block.
_QUANTISATION_SCALE = 2.0**26

# Word shapes preserve punctuation and map capitals to "A", digits to "0" and other letters to "a".
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_CHAR_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_CHAR_SHAPE_TABLE[ord("a") : ord("z") + 1] = _CHAR_SHAPE_TABLE[0x80:] = ord("a")


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: a `projection` from term weights to the latent space, plus example unit vectors and labels."""

    projection: np.ndarray
    examples: np.ndarray
    good: np.ndarray

    def vote(
        self, term_matrix: np.ndarray, num_neighbours: int, weight_exponent: float = 1
    ) -> np.ndarray:
        """Return each document's fraction of good neighbours, weighted by `similarity ** weight_exponent`."""
        if not len(self.good):
            return np.zeros(len(term_matrix))
        similarities = (
            _project_to_latent(term_matrix, self.projection) @ self.examples.T
        )
        k = min(num_neighbours, len(self.good))
        doc_idx, example_idx = np.nonzero(
            (similarities >= np.partition(similarities, -k)[:, [-k]])
            & (similarities > 0)
        )
        weights = similarities[doc_idx, example_idx] ** weight_exponent
        totals = np.bincount(doc_idx, weights, len(term_matrix))
        return np.bincount(
            doc_idx, weights * self.good[example_idx], len(term_matrix)
        ) / np.where(totals > 0, totals, 1)


def quality_score_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's quality score and prediction, holding out about 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_neighbour_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_neighbour_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    seed: int = 0,
) -> NeighbourModel:
    """Fit a k-NN model whose latent space is spanned by the top singular vectors of a sample's TF-IDF matrix.

    The sample comes from `sample_labelled_documents`. The model stores `dimensions` values per term
    and per example, for at most `max_examples` examples, regardless of corpus size.
    """
    ship_library(docs.sparkSession)
    sample = sample_labelled_documents(docs, labels, max_examples, seed)
    examples = (
        sample.mapInArrow(
            _vectorise_examples, "doc_id LONG, good BOOLEAN, terms BINARY"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    term_matrix = (
        flatten_bytes(examples["terms"])[0]
        .view(np.float16)
        .reshape(-1, NUM_TERMS)
        .astype(np.float32)
    )
    idf = (
        1 + np.log((1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0)))
    ).astype(np.float32)
    tfidf = _l2_normalise(term_matrix * idf)
    components = np.linalg.eigh(tfidf.T @ tfidf).eigenvectors[:, -dimensions:]
    projection = idf[:, None] * components.astype(float)
    return NeighbourModel(
        projection,
        _project_to_latent(term_matrix, projection),
        examples["good"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    model: NeighbourModel,
    num_neighbours: int = 15,
    weight_exponent: float = 4,
) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 for each row, based only on its full text.

    Each document is compared with every example. The `num_neighbours` nearest examples vote, including
    ties at the cutoff. Votes are weighted by cosine similarity raised to `weight_exponent`, so a few close
    examples of a rare kind outweigh many distant ones. The score is 0 when no example is similar, as with
    null or empty texts or a model with no examples. Rows are scored independently without a shuffle,
    so duplicate rows and null ids are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches):
            scores = broadcast_model.value.vote(
                term_weights(block["text"]), num_neighbours, weight_exponent
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id LONG, score DOUBLE"
    )


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return a matrix of log(1 + count) weights with one row per text and `NUM_TERMS` columns."""
    words = WordSequence(texts)
    shape_hashes = words.hashes_in(_CHAR_SHAPE_TABLE[words.data])
    repeat_starts = find_repeated_windows(words, PHRASE_WORDS)
    row_offsets = words.text_of * NUM_TERMS
    flat_indices = [
        row_offsets + hash_to_bucket(words.hashes, WORD_TERMS),
        row_offsets + WORD_TERMS + hash_to_bucket(shape_hashes, SHAPE_TERMS),
        row_offsets[repeat_starts]
        + WORD_TERMS
        + SHAPE_TERMS
        + hash_to_bucket(shape_hashes[repeat_starts], REPEAT_TERMS),
    ]
    counts = np.bincount(np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS)
    return np.log1p(counts.astype(np.float32)).reshape(-1, NUM_TERMS)


def _split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, CPU_CACHE_BATCH_BYTES):
        yield from (
            batch.slice(start, BLOCK_ROWS) for start in range(0, len(batch), BLOCK_ROWS)
        )


def _vectorise_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in _split_into_blocks(batches):
        weights = term_weights(block["text"]).astype(np.float16).ravel()
        packed_weights = to_binary_array(weights, NUM_TERMS * np.arange(len(block) + 1))
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "good": block["good"], "terms": packed_weights}
        )


def _project_to_latent(term_matrix: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalise(term_matrix @ projection) * _QUANTISATION_SCALE)
        / _QUANTISATION_SCALE
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
