"""Brute-force reference implementations of the jobs that load a feed or compare it with a landed table."""

from collections import Counter, defaultdict
from datetime import datetime

from quayside.feeds import MEMBERS, PAYMENTS
from tests.support.plain_reading import convert, fault, fits, ascii_lower
from tests.support.plain_site import (
    FEED_BY_NAME,
    ReferenceDataset,
    get_header,
    get_column_types,
)


def get_landed_rows(site: ReferenceDataset, feed: str) -> list[tuple]:
    return [values for _, values in site.landed(feed)]


def append_load(site: ReferenceDataset):
    return get_landed_rows(site, "rides") + site.delivered("rides")


def replace_load(site: ReferenceDataset):
    return site.delivered("members") or get_landed_rows(site, "members")


def database_append(site: ReferenceDataset):
    return site.delivered("tickets")


def database_replace(site: ReferenceDataset):
    return replace_load(site)


def replace_all_or_nothing(site: ReferenceDataset):
    files = site.delimited("rides")
    return (
        site.delivered("rides")
        if files and all(file.loadable for file in files)
        else get_landed_rows(site, "rides")
    )


def append_new_rows(site: ReferenceDataset):
    seen = set(get_landed_rows(site, "rides"))
    for file in site.loadable("rides"):
        for record in file.records[1:]:
            if tuple(record.fields) not in seen:
                seen.add(tuple(record.fields))
                yield file.file_id, record.line_no, *record.fields


def typed_load(site: ReferenceDataset):
    return [
        tuple(map(convert, row, get_column_types(PAYMENTS)))
        for row in site.delivered("payments")
    ]


def snapshot_replace(site: ReferenceDataset):
    deliveries = defaultdict(list)
    latest_snapshots = {}
    for file in site.delimited("products"):
        deliveries[file.modified_at.date(), file.folder].append(file)
    for (day, folder), files in sorted(deliveries.items()):
        if all(file.loadable for file in files):
            latest_snapshots[folder] = [
                (folder, day, file.file_id, record.line_no, *record.fields)
                for file in files
                for record in file.records[1:]
            ]
    return [row for rows in latest_snapshots.values() for row in rows]


def get_latest_members(candidates: list[tuple[tuple, str]]) -> list[tuple]:
    """Return the latest record per member from (values, origin) pairs, with the origin as the last field."""

    def sort_key(candidate):
        values, origin = candidate
        has_timestamp = values[-1] is not None and fits(values[-1], "timestamp")
        timestamp = convert(values[-1], "timestamp") if has_timestamp else datetime.min
        return (
            has_timestamp,
            timestamp,
            origin == "file",
            [(value is not None, value) for value in values[1:]],
        )

    latest_by_key = {
        (values[0] or "").strip(" "): (*values[1:], origin)
        for values, origin in sorted(candidates, key=sort_key)
    }
    return [(key, *row) for key, row in latest_by_key.items() if key]


def upsert_load(site: ReferenceDataset):
    existing = get_landed_rows(site, "members")
    incoming = site.delivered("members")
    return get_latest_members(
        [(row, "table") for row in existing] + [(row, "file") for row in incoming]
    )


def load_by_name(site: ReferenceDataset):
    for file in site.delimited("members"):
        names = [
            ascii_lower(name.strip(" ")) for name in get_header(file.records) or []
        ]
        data = file.records[1:]
        if "member_id" in names and not any(
            fault(record, ["varchar(255)"] * len(names)) for record in data
        ):
            for record in data:
                values = (
                    record.fields[names.index(name)] if name in names else None
                    for name in MEMBERS.names
                )
                yield file.file_id, record.line_no, *values


def quarantine_load(site: ReferenceDataset):
    for file in site.delimited(*FEED_BY_NAME):
        feed = FEED_BY_NAME[file.feed]
        for record in file.records[1:]:
            if reason := fault(record, get_column_types(feed)):
                invalid_columns = (
                    name
                    for (name, data_type), value in zip(feed.columns, record.fields)
                    if not fits(value, data_type)
                )
                column = next(invalid_columns) if reason == "value" else None
                yield file.file_id, record.line_no, feed.name, reason, len(
                    record.fields
                ), column


def incremental_load(site: ReferenceDataset):
    load_log = site.table("load_log")
    for feed in ("rides", "members"):
        landed_counts = Counter(load_id for load_id, _ in site.landed(feed))
        for file in site.files(feed):
            previous_loads = [
                load
                for load in load_log
                if (load.table_name, load.source_file) == (feed, file.file_path)
            ]
            if any(load.load_timestamp >= file.modified_at for load in previous_loads):
                yield file.file_id, feed, "skipped", 0, 0
            elif not file.loadable:
                yield file.file_id, feed, "rejected", 0, 0
            else:
                deleted_count = sum(
                    landed_counts[load.load_id] for load in previous_loads
                )
                yield file.file_id, feed, (
                    "changed" if previous_loads else "new"
                ), deleted_count, len(file.rows)


def reload_diff(site: ReferenceDataset):
    existing = defaultdict(Counter)
    incoming = defaultdict(Counter)
    for counts_by_key, rows in (
        (existing, get_landed_rows(site, "members")),
        (incoming, site.delivered("members")),
    ):
        for row in rows:
            counts_by_key[row[0]][row] += 1
    for key in {*existing, *incoming}:
        before, after = existing[key], incoming[key]
        change_type = (
            "added"
            if not before
            else "removed" if not after else "same" if before == after else "changed"
        )
        yield key, before.total(), after.total(), (before & after).total(), change_type


def load_content_verify(site: ReferenceDataset):
    landed_counts = defaultdict(Counter)
    for feed in ("rides", "members"):
        for load_id, values in site.landed(feed):
            landed_counts[feed, load_id][values] += 1
    for load in site.table("load_log"):
        file = site.by_path.get(load.source_file)
        if (
            file
            and file.is_file
            and file.feed == load.table_name in ("rides", "members")
            and file.loadable
        ):
            source_rows = Counter(file.rows)
            target_rows = landed_counts[file.feed, load.load_id]
            diff_counts = (source_rows - target_rows).total(), (
                target_rows - source_rows
            ).total()
            yield load.load_id, file.file_id, source_rows.total(), target_rows.total(), *diff_counts, source_rows == target_rows


def streamed_rides(site: ReferenceDataset):
    files = site.loadable("rides")
    return [
        (file.file_path, record.line_no, *record.fields)
        for file in files
        for record in file.records[1:]
    ]


def primary_key_load(site: ReferenceDataset):
    existing_keys = {row[0] for row in get_landed_rows(site, "rides")}
    for file in site.files("rides"):
        keys = [row[0] for row in file.rows] if file.loadable else []
        if not keys or None in keys or len(set(keys)) < len(keys):
            yield file.file_id, (
                "not_loadable"
                if not keys
                else "null_key" if None in keys else "repeated_key"
            ), 0, 0
        elif conflicting_keys := existing_keys.intersection(keys):
            yield file.file_id, "key_exists", 0, len(conflicting_keys)
        else:
            existing_keys.update(keys)
            yield file.file_id, "ok", len(keys), 0


def member_history_load(site: ReferenceDataset):
    candidates = [(row, "table") for row in get_landed_rows(site, "members")]
    candidates += [(row, "file") for row in site.delivered("members")]
    candidates_by_timestamp = defaultdict(list)
    versions_by_key = defaultdict(list)
    for values, origin in candidates:
        if values[-1] is not None and fits(values[-1], "timestamp"):
            candidates_by_timestamp[convert(values[-1], "timestamp")].append(
                (values, origin)
            )
    for timestamp in sorted(candidates_by_timestamp):
        for key, *values, _, _ in get_latest_members(
            candidates_by_timestamp[timestamp]
        ):
            if not versions_by_key[key] or versions_by_key[key][-1][0] != values:
                versions_by_key[key].append((values, timestamp))
    for key, versions in versions_by_key.items():
        for (values, valid_from), (_, valid_to) in zip(
            versions, [*versions[1:], (None, None)]
        ):
            yield key, *values, valid_from, valid_to, valid_to is None
