"""Topics: a Kafka topic, or a folder (or single file) of Parquet rows in the message envelope."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Needs the ``spark-sql-kafka-0-10`` package on the cluster."""

    servers: str
    name: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class DirectoryTopic:
    """A topic kept as Parquet files with the envelope columns.

    ``path`` is a folder, or a single Parquet file. ``partitions`` is the number of topic
    partitions a publisher spreads unkeyed messages over.
    """

    path: str
    partitions: int = 2

    @property
    def name(self) -> str:
        base = self.path.rstrip("/").rsplit("/", 1)[-1]
        return base[: -len(".parquet")] if base.endswith(".parquet") else base


Topic = KafkaTopic | DirectoryTopic
