"""The wiki database the loader copies: its source tables, cursors and keys, and run settings."""

from __future__ import annotations

from dataclasses import dataclass

DB_NAME = "wiki"
DATA_SOURCE = "Aurora"
SOURCE_TYPE = "Structured"
# Root of the staging store, as recorded in the ledger's file paths.
STAGING_ROOT = "store://lake-bucket-7"


@dataclass(frozen=True)
class CursorSpec:
    table: str
    cursor: str
    key: str


# Cursor and key of each source table. wiki_user is read by its integer id.
CURSORS = {
    "wiki_page": CursorSpec("wiki_page", "touched", "page_id"),
    "page_revision": CursorSpec("page_revision", "rev_ts", "rev_id"),
    "wiki_user": CursorSpec("wiki_user", "user_id", "user_id"),
}
SOURCE_TABLES = tuple(CURSORS)
