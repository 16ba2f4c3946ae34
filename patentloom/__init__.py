"""Patent analytics on Apache Spark: from bulk archives to rankings, trends and networks."""

from patentloom.model import BulkSources, PatentTables
from patentloom.session import build_session
from patentloom.sources.files import MissingInputError
from patentloom.sources.store import open_store

__all__ = [
    "BulkSources",
    "MissingInputError",
    "PatentTables",
    "build_session",
    "open_store",
]
