"""Each example plugs a deliberately simple model into an inference hook. Copy one and substitute your own model."""

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from emberline.images.labelling import classify_with_network
from emberline.plans.layout import spread
from emberline.sources.tables import read_table
from emberline.vectors.analysis import classify_vectors
from emberline.vectors.queries import EMBEDDING_DIM

CLASSES = 10
CHANNELS = ("red", "green", "blue")


def _compression_ratio(text: str) -> float:
    return len(zlib.compress(text.encode())) / len(text.encode())


def _load_channel_network() -> Callable[[np.ndarray], np.ndarray]:
    return lambda inputs: inputs.mean(axis=(2, 3))
