"""Directory layout of the lakehouse that the jobs write to."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pollhouse.scratch import create_scratch_folder


@dataclass(frozen=True)
class Lake:
    """Paths to the lakehouse zones under `root`."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root` if given, otherwise a temporary, application-scoped lake."""
        return cls(root or create_scratch_folder(spark))

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def quarantine(self, category: str) -> str:
        return self.folder(f"quarantine/{category}")

    @property
    def landing(self) -> str:
        return self.folder("landing")

    @property
    def trusted(self) -> str:
        return self.folder("trusted")

    @property
    def curated(self) -> str:
        return self.folder("curated")

    @property
    def warehouse(self) -> str:
        return self.folder("warehouse")

    @property
    def arrays(self) -> str:
        return self.folder("exports/parliaments")

    @property
    def journal(self) -> str:
        return self.folder("journal")
