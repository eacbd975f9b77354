"""File discovery for landing directories. Every input file is either read or reported."""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderloom import filesystem

# Office lock files, and marker files left by file browsers and job committers.
IGNORED_FILES_PATTERN = (
    r"(^|/)(~\$[^/]*|\.~lock\.[^/]*#|\.DS_Store|Thumbs\.db|desktop\.ini"
    r"|_SUCCESS|_receipt\.json|\.[^/]*\.crc|_temporary/.*)$"
)

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_$")


@dataclass(frozen=True)
class InputFiles:
    """A recursive file listing by relative path, excluding lock and marker files.

    Spark's readers silently skip `empty` files and `hidden` ones, whose file or directory
    name starts with '_' or '.'. `readable` maps the remaining files to their sizes.
    """

    readable: dict[str, int]
    empty: list[str]
    hidden: list[str]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """List the files at or under `path`. The listing is empty if `path` does not exist."""
        files = cls({}, [], [])
        for name, size in filesystem.file_sizes(spark, path).items():
            if re.search(IGNORED_FILES_PATTERN, name):
                continue
            if _HIDDEN_PATH_PATTERN.search(name):
                files.hidden.append(name)
            elif size:
                files.readable[name] = size
            else:
                files.empty.append(name)
        return files


def relative_file_name(spark: SparkSession, path: str, file_path: Column) -> Column:
    """Return `file_path` relative to `path`, so same-named files in different subdirectories stay distinct."""
    uri_path = F.regexp_replace(file_path, "^[^/]*(//[^/]*)?", "")
    return F.substr(uri_path, F.lit(len(filesystem.folder_prefix(spark, path)) + 1))
