"""Tokenizer files, read on the driver and broadcast to the executors."""

import hashlib
import os
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer file (a few MB). Compared by suffix and digest, so workers can use it as a cache key."""

    suffix: str
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read and broadcast a local file. Relative paths are resolved against ``TOKENIZER_DIR``, if set."""
        file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
        content = file.read_bytes()
        return cls(
            file.suffix,
            hashlib.sha256(content).hexdigest(),
            spark.sparkContext.broadcast(content),
        )
