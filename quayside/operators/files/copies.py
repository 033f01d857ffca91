"""Detect duplicate files and files with overlapping records."""

from pyspark.sql import DataFrame

from quayside.functions.hashing import fingerprint
from quayside.functions.sql import aggregate, identifier
from quayside.operators.components import connected_components
from quayside.operators.loading.delivery import Delivery
from quayside.runtime.joins import lookup
from quayside.runtime.staging import stage
from quayside.runtime.windows import min_before, running, sum_after, sum_before
from quayside.sources.drop import Drop

_FILE_ORDER = ("modified_at", "file_id")


def find_duplicate_files(drop: Drop) -> DataFrame:
    """Return files that are byte-identical to an earlier file, with the original's ID and the number of copies.

    Files are never reassembled. An order-independent hash finds candidate duplicates in one scan. For those files
    only, each line's SHA-256 is rehashed with its position, and 240 bits of each result are XORed together.
    """
    lines = drop.lines().where("octet_length(line_bytes) > 0")
    unordered_hashes = aggregate(
        lines,
        ["file_id"],
        "sum(octet_length(line_bytes)) AS size_bytes",
        "bit_xor(xxhash64(line_bytes)) AS rough",
    )
    match_counts = running(
        unordered_hashes,
        ["size_bytes", "rough"],
        ["file_id"],
        earlier=sum_before("1"),
        later=sum_after("1"),
    )
    candidates = match_counts.where("earlier + later > 0").select(
        "file_id", "size_bytes"
    )

    line_hashes = lookup(lines, candidates, "file_id").selectExpr(
        "* EXCEPT (line_bytes)", "sha2(line_bytes, 256) AS digest"
    )
    positional_hashes = running(
        line_hashes, ["file_id"], ["line_no"], place=sum_before("1")
    ).selectExpr("file_id", "size_bytes", "sha2(concat(digest, place), 256) AS digest")
    xor_exprs = ", ".join(
        f"bit_xor(bigint(conv(substring(digest, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    content_hashes = aggregate(
        positional_hashes, ["file_id", "size_bytes"], f"array({xor_exprs}) AS content"
    )
    grouped = running(
        content_hashes.join(drop.files.select(*_FILE_ORDER), "file_id"),
        ["content"],
        _FILE_ORDER,
        original=min_before(f"struct({', '.join(_FILE_ORDER)})"),
        earlier=sum_before("1"),
        later=sum_after("1"),
    )
    return grouped.where("earlier > 0").selectExpr(
        "file_id",
        "original.file_id AS original_file_id",
        "size_bytes",
        "earlier + 1 + later AS copies",
    )


def group_overlapping_files(delivery: Delivery) -> DataFrame:
    """Assign each loadable file to a group of files that share records, directly or transitively.

    Each file containing a record is linked only to the first such file, so a record present in every file adds just
    one edge per file. ``surplus_rows`` is the number of duplicate rows that appending the whole group would add.
    """
    record_hash = fingerprint([identifier(column.name) for column in delivery.columns])
    file_records = (
        delivery.rows(keep=["file_id"])
        .selectExpr("file_id", f"{record_hash} AS record")
        .select("file_id", "record.*")
    )
    with_first_file = running(
        file_records.distinct(),
        ["high", "low"],
        ["file_id"],
        first_holder=min_before("file_id"),
    )
    link_counts = stage(with_first_file.groupBy("file_id", "first_holder").count())

    edges = link_counts.where("first_holder IS NOT NULL").selectExpr(
        "file_id AS a", "first_holder AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "file_id")
    original_counts = link_counts.where("first_holder IS NULL").selectExpr(
        "file_id", "count AS original_rows"
    )
    joined = delivery.loadable.join(components, "file_id", "left").join(
        original_counts, "file_id", "left"
    )
    surplus_expr = "loadable_rows - coalesce(original_rows, 0) AS surplus"
    files = stage(
        joined.selectExpr(
            "file_id", "coalesce(component, file_id) AS component", surplus_expr
        )
    )
    groups = aggregate(
        files,
        ["component"],
        "min(file_id) AS group_id",
        "count(*) AS group_files",
        "sum(surplus) AS surplus_rows",
    )
    return lookup(files, groups, "component").select(
        "file_id", "group_id", "group_files", "surplus_rows"
    )
