"""A small dataset of edge cases. All data is synthetic, including the corrupted files and log lines."""

import codecs
import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from quayside.feeds import FEEDS, MEMBERS, PAYMENTS, PRODUCTS, RIDES, TICKETS
from tests.support.building import NOON, Files, delimited, write_tables

BOM = codecs.BOM_UTF8
NUMBERS = [
    "1",
    " 7 ",
    "+8",
    "-3",
    "007",
    "2.0",
    "2.005",
    "-0.005",
    "1e3",
    "1,5",
    "9999999999.995",
    "\t4",
    ".5",
    "٣",
]
TIMES = [
    "2025-03-30 02:30:00",
    " 2025-01-02 03:04:05",
    "0001-01-01 00:00:00",
    "2025-02-30 00:00:00",
    "2025-01-01",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "N/A",
    "card",
    "Card",
    "a\nb",
    "OF-001",
    "OF-😀1",
    "a\\b",
    "😀" * 255,
    "\uffee",
    "TRUE",
]


def write_edge_case_dataset(folder: Path) -> str:
    rng = random.Random(7)
    files = _build_files()
    return write_tables(
        folder,
        **files.tables(),
        **_build_manifest_tables(rng, files),
        **_build_landed_tables(rng),
        manifest_drafts=[
            {"draft_id": i, "yaml_text": text} for i, text in enumerate(_DRAFTS)
        ],
        quality_rules=_build_quality_rules(),
        audit_lines=_build_audit_lines(rng),
    )


def _build_files() -> Files:
    files = Files()

    def add(feed, name, content, days=0, **attributes):
        step = (1, 1, 29, 10**11)[len(files.entries) % 4]
        files.add(
            f"/in/{name}",
            content,
            feed and feed.name,
            step,
            modified_at=NOON + timedelta(days),
            **attributes,
        )

    for i, ids in enumerate(["aab", "bc", "cd", "de", "z"]):
        add(RIDES, f"rides/chain{i}.csv", delimited(RIDES, *ids), days=-i)
    multiline_rows = [
        [str(n), '"two\r\nlines"', '""', 'a"b,"c', '"""x"""', '"\n\n"']
        for n in range(40)
    ]
    add(
        RIDES,
        "rides/spanning.CSV",
        BOM + b"\n\r\n" + delimited(RIDES, *multiline_rows, line_end="\r\n").encode(),
    )
    add(
        RIDES,
        "rides/_wide [1].txt",
        delimited(RIDES, ['"a"'], ["😀" * 255], header=RIDES.names[::-1])[:-1],
        days=1,
    )
    add(
        RIDES,
        "rides/too_wide.csv",
        delimited(RIDES, ["1"], ["2", "x" * 256], ["3"]),
        days=2,
    )
    add(RIDES, "rides/ragged.csv", delimited(RIDES, ["1"]) + "total: 1\n", days=2)
    add(
        RIDES,
        "rides/unclosed.csv",
        delimited(RIDES, ["1"], ["2", '5" pipe'], *map(str, range(150))),
    )
    add(
        RIDES,
        "rides/unclosed_latin.csv",
        delimited(RIDES, ['"1\\'], ["ñ"]).encode("latin1"),
    )
    add(RIDES, "rides/header_only.csv", delimited(RIDES))
    add(RIDES, "rides/copy.dat", delimited(RIDES, *"aab"))
    add(RIDES, "rides/same_lines.csv", delimited(RIDES, *"aba"))
    add(RIDES, "rides/locked.csv", delimited(RIDES, *"aab"), readable=False)
    add(RIDES, "rides/folder.csv", b"", is_directory=True)
    add(RIDES, "rides/empty.csv", b"")

    versions = [
        [key, "Ana", *[""] * 6, time]
        for key in ("1", " 1 ", "2", '""', "")
        for time in TIMES
    ]
    add(
        MEMBERS,
        "members/versions.csv",
        delimited(MEMBERS, *versions, ["3", '"a;b "', '""', "😀" * 255]),
    )
    add(
        MEMBERS,
        "members/latin_header.csv",
        delimited(MEMBERS, ["4"], header=["año"] * 9).encode("latin1"),
        days=1,
    )
    add(
        MEMBERS,
        "members/renamed.csv",
        ' EMAIL ;Member_ID;extra;email;\ne@x;5;x;second;\n"";6;;;\n',
        days=2,
    )
    add(MEMBERS, "members/keyless.csv", "email;phone\ne@x;1\n", days=3)
    add(
        MEMBERS,
        "members/legacy.csv",
        delimited(MEMBERS, ["7", "Muñoz “el niño” €"]).encode("cp1252") + b"\x81",
    )
    add(
        MEMBERS,
        "members/little.csv",
        codecs.BOM_UTF16_LE + "a;b\n\u0a0a;😊\r\n".encode("utf-16le") + b"\x00",
    )
    add(
        MEMBERS,
        "members/big.csv",
        codecs.BOM_UTF16_BE + "a;b\n\U00012a0a;\u010a\nend".encode("utf-16be"),
    )

    valid_row = ["+1", " 2 ", "-2.005", " EU", TIMES[0], "0001-01-01", "TRUE"]
    add(
        PAYMENTS,
        "payments/sound.csv",
        delimited(
            PAYMENTS, valid_row, valid_row, ["-9223372036854775808", "", "", '""']
        ),
    )
    invalid_rows = [
        ["2.0"],
        ["1", "9223372036854775808"],
        ["", "", '""'],
        ["", "", "", "EURO"],
        [*valid_row[:4], TIMES[3]],
    ]
    add(
        PAYMENTS,
        "payments/misfits.csv",
        delimited(PAYMENTS, valid_row, *invalid_rows, [*valid_row[:6], "yes"]),
    )

    add(PRODUCTS, "north/old.csv", delimited(PRODUCTS, ["1", "old"]), days=-2)
    add(
        PRODUCTS,
        "north/a.csv",
        delimited(
            PRODUCTS, ["1", '12"', '""', "\\N"], ["2", '14"'], ["3", *"abcd", "e\\"]
        ),
    )
    add(PRODUCTS, "north/b.txt", delimited(PRODUCTS, "1abcde", line_end="\r\n"))
    add(PRODUCTS, "north/c.dat", "not a snapshot")
    add(PRODUCTS, "north/new.csv", delimited(PRODUCTS, "1abcde"), days=1)
    add(PRODUCTS, "north/new_broken.csv", delimited(PRODUCTS) + 'a"|b\\\nc\n', days=1)
    add(PRODUCTS, "south/broken.csv", delimited(PRODUCTS))

    escaped_row = [
        "\\N",
        "",
        "a\\\tb",
        "\\0\\b\\n\\r\\t\\Z\\q",
        "\\\\N\\\\n",
        '"quoted"  ',
    ]
    add(
        TICKETS,
        "tickets/escapes.txt",
        delimited(TICKETS, escaped_row, escaped_row, ["😀" * 255], line_end="\r\n"),
    )
    add(
        TICKETS,
        "tickets/open.txt",
        delimited(TICKETS, [*"abcde", "f\\"], [*"abcde", "f\\\\"]),
    )

    add(
        None,
        "misc/names.csv",
        BOM + 'id;ID;;"x;\ny"; a.b ;id0;É;é;`\n1;2;3;4;5;6;7;8;9\n'.encode(),
    )
    add(None, "misc/one_column.csv", "code\n1\n\n2\r3\n\r")
    add(None, "misc/tie.csv", 'a,b|c|"d;e"\n1,2|3|4\n')
    add(None, "misc/open_header.csv", 'a;"b\n1;2\n')
    add(None, "misc/escaped_header.csv", "a;b\\\n1;2\\\n3;4\n")
    add(None, "misc/only_mark.csv", BOM)
    add(None, "misc/late_mark.csv", b"\n" + BOM + b"\n1\n")
    add(None, "misc/.csv", "a\n1\n")
    add(None, "misc/eighth.csv", b"a\n" + b"x" * (131_072 - 2))
    add(
        None,
        "misc/cut_character.csv",
        b"a\n" + b"x" * 255_997 + "€\n".encode() + b"\xff\n",
    )
    add(None, "misc/late_accent.csv", b"a\n" + b"x" * 255_998 + b"\xf1\n")
    add(
        None,
        "misc/junk.txt",
        "\ufffd".encode() + b"\xed\xa0\x80\xf0\x9f\n" + random.Random(1).randbytes(600),
    )
    files.lines.append({"file_id": 999, "line_no": 1, "line_bytes": b"of no file\n"})
    return files


def _build_manifest_tables(rng: random.Random, files: Files) -> dict[str, list[dict]]:
    target_tables = [("public", feed.name, feed.columns) for feed in FEEDS] + [
        ("", "tickets", TICKETS.columns)
    ]
    target_tables.append(("Copia", "odd", [(" Code ", "geometry")]))
    engines = [
        ("postgres", None),
        ("postgres", "public"),
        ("sqlserver", "public"),
        ("mysql", ""),
        ("mariadb", None),
    ]
    defaults = [
        None,
        {"schema_name": "public", "field_delimiter": ":"},
        {"truncate_before_load": True},
    ]
    manifests = [
        {
            "manifest_id": i,
            "execution_id": f"ejecución-{i}",
            "db_engine": engines[i % 5][0],
            "default_schema": engines[i % 5][1],
            "base_dir": "/in",
            "started_at": NOON - timedelta(hours=i // 2),
            "task_defaults": {"active": False} if i == 7 else defaults[i % 3],
        }
        for i in range(9)
    ]
    delimiters = {feed.name: feed.format.delimiter for feed in FEEDS}
    sources = [(entry["file_path"], entry["feed"]) for entry in files.entries] + [
        (None, None),
        ("/in/gone.csv", None),
    ]
    tasks = []
    for manifest_id in (*range(8), 99):
        for position, (path, feed) in enumerate(rng.sample(sources, len(sources))):
            path_variants = [
                path,
                path and path.removeprefix("/in/"),
                path and path.replace("/", "\\"),
            ]
            per_file_table = path and f"Año {path.rpartition('/')[2]}"
            tables = [feed or per_file_table] * 9 + [
                f" {feed} ",
                "odd",
                "shared",
                " ",
                None,
            ]
            tasks.append(
                {
                    "task_id": 1000 - len(tasks),
                    "manifest_id": manifest_id,
                    "task_seq": 3 * position - 5,
                    "file_path": (
                        rng.choice(path_variants)
                        if position != 9
                        else tasks[-1]["file_path"]
                    ),
                    "file_encoding": rng.choice(
                        [None, "utf8", "utf8", "Latin1", "ISO-8859-1"]
                    ),
                    "table_destination": rng.choice(tables),
                    "schema_name": rng.choice(
                        ["public"] * 5 + [None, "Copia", "copia"]
                    ),
                    "field_delimiter": rng.choice(
                        [delimiters.get(feed)] * 9 + [None, ";;"]
                    ),
                    "crear_tabla_si_no_existe": rng.choice([None, True, False]),
                    "truncate_before_load": rng.choice(
                        [None, False, False, False, True]
                    ),
                    "active": (
                        None
                        if manifest_id == 7
                        else rng.choice([None, True, True, True, False])
                    ),
                }
            )
    return {
        "manifests": manifests,
        "load_tasks": tasks,
        "target_schemas": [{"schema_name": name} for name in ("public", "Copia")],
        "target_columns": [
            {
                "schema_name": schema,
                "table_name": table,
                "column_no": 2 * position,
                "column_name": name,
                "data_type": data_type,
            }
            for schema, table, columns in target_tables
            for position, (name, data_type) in enumerate(columns)
        ],
    }


def _build_landed_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_value(column: str) -> str | None:
        if column == "phone":
            return None
        candidates = (
            TIMES
            if column.endswith(("_at", "_date"))
            else TEXTS if column.endswith(("type", "code")) else NUMBERS
        )
        return rng.choice(
            rng.choice([candidates[:2]] * 12 + [candidates] * 3 + [TEXTS])
        )

    def generate_rows(feed, count: int, load_ids: list) -> list[dict]:
        rows = [
            {name: generate_value(name) for name in feed.names} for _ in range(count)
        ]
        return [
            row | {"load_id": rng.choice(load_ids)}
            for row in rows + rows[:10] + rows[:3]
        ]

    rides = generate_rows(RIDES, 120, [None, 3, 4, 5, 50]) + [
        {"load_id": 1, "ride_id": ride_id} for ride_id in "aab"
    ]
    rides += [
        {"load_id": 2, "ride_id": ride_id, "member_id": " 404"} for ride_id in "bx"
    ] + [{"load_id": 2, "ride_id": "b"}]
    rides.append({"load_id": 60, "ride_id": "9", "fare": "1", "pickup_at": TIMES[0]})
    loads = [
        (1, "run-0", "rides", "rides/chain0.csv", 0, 3),
        (2, "run-1", "rides", "rides/chain1.csv", -5, 2),
        (3, "run-2", "rides", "rides/chain1.csv", -4, None),
        (4, "run-without-log", "rides", "rides/ragged.csv", -1, 1000),
        (5, "run-3", "members", "members/versions.csv", -1, 5),
        (6, "run-4", "members", "rides/chain2.csv", 9, 0),
        (7, "run-5", "rides", "gone.csv", 0, 4),
    ]
    return {
        "landed_rides": rides,
        "landed_members": generate_rows(MEMBERS, 60, [None, 4, 5]),
        "load_log": [
            {
                "load_id": load_id,
                "execution_id": execution_id,
                "table_name": table,
                "source_file": f"/in/{name}",
                "load_timestamp": NOON + timedelta(days),
                "rows_inserted": count,
            }
            for load_id, execution_id, table, name, days, count in loads
        ],
    }


def _build_quality_rules() -> list[dict]:
    rules = [
        ("rides", "ride_id", "required", "error", {}),
        ("rides", "remark", "unique", "warn", {}),
        ("rides", "payment_type", "unique", "error", {}),
        ("rides", "pickup_at", "type", "error", {"data_type": "timestamp"}),
        ("rides", "remark", "type", "warn", {"data_type": "varchar(2)"}),
        ("rides", "tip", "type", "error", {"data_type": "geometry"}),
        ("rides", "tip", "type", "error", {}),
        (
            "rides",
            "fare",
            "range",
            "error",
            {"min_value": Decimal("0.00"), "max_value": Decimal("7.00")},
        ),
        ("rides", "tip", "range", "warn", {}),
        (
            "rides",
            "payment_type",
            "allowed",
            "warn",
            {"allowed_values": ["card", None, "it's ${x}"]},
        ),
        ("rides", "prepaid", "allowed", "warn", {"allowed_values": []}),
        ("rides", "prepaid", "allowed", "error", {}),
        ("rides", "office_code", "like", "warn", {"like_pattern": "OF-__"}),
        ("rides", "office_code", "like", "info", {"like_pattern": "a\\%%"}),
        ("rides", "office_code", "like", "warn", {"like_pattern": "a_b"}),
        ("rides", "fare", "astrology", "error", {}),
        ("rides", "load_id", "required", "error", {}),
        ("rides", "FARE", "required", "error", {}),
        ("offices", "fare", "required", "error", {}),
        ("members", "member_id", "unique", "warn", {}),
        ("members", "birth_date", "type", "error", {"data_type": "date"}),
    ]
    return [
        {
            "rule_id": 100 - i,
            "table_name": table,
            "column_name": column,
            "kind": kind,
            "severity": severity,
        }
        | params
        for i, (table, column, kind, severity, params) in enumerate(rules)
    ]


def _build_audit_lines(rng: random.Random) -> list[dict]:
    event_names = [
        "file_start",
        "file_success",
        "file_success",
        "file_error",
        "table_truncated",
        "table_creation_error",
    ]
    event_names = event_names * 3 + [
        "process_complete",
        "process_failed",
        "pipeline_summary",
        "table_created",
        "unheard_of",
    ]
    detail_choices = {
        "execution_id": [
            f"run-{number}" for number in (0, 0, 0, 0, 1, 1, 2, 3, 4, 5, 6, 7)
        ]
        + [17],
        "status": ["COMPLETED", "PARTIAL", None],
        "file": ["/in/a.csv", "/in/a.csv", "año.csv", ["a"]],
        "schema": ["public", "public", "", None],
        "destination_table": ["rides", "rides", "Rides", 3],
        "tabla": ["members", None],
        "rows_inserted": [0, 10, 10, 11, 12, 13, 9000, -1, "12", 2.0],
        "duration_seconds": [0, 0.25, 1.5, 3, 1e-3, "1"],
        "total_rows": [10, 21, None],
        "total_tasks": [0, 3],
        "failed_tasks": [0, 1],
        "archivos": [["a.csv", "b.csv"], [], "a.csv"],
        "error": ["byte 12 of 'a\n\"b' and \"c'\" isn't 3.5", "", None],
        "message": ["line 7", "line 81"],
    }
    log_paths = [
        "/a/log_1.json",
        "/a/log_2.json",
        "/a/other.json",
        "/b/log_1.json",
        "/b/LOG_9.json",
        "log_5.json",
    ]
    malformed_lines = [
        "",
        "  ",
        "{bad",
        "[1]",
        '{"evento": "no_time"}',
        '{"timestamp": "2025-02-30T00:00:00", "evento": "x"}',
    ]
    lines = [
        {
            "log_path": "/b/log_2.json",
            "line_no": 1,
            "line_text": "{cut",
            "received_at": NOON,
        }
    ]
    for line_no in range(600):
        # Timestamps span the start of daylight saving time and include many ties.
        event_time = datetime(2025, 3, 30) + timedelta(
            minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 250_001])
        )
        details = {
            key: rng.choice(values)
            for key, values in detail_choices.items()
            if rng.random() < 0.9
        }
        event = {
            "timestamp": event_time.isoformat(),
            "evento": rng.choice(event_names),
            "detalles": details,
        }
        text = (
            rng.choice(malformed_lines)
            if rng.random() < 0.05
            else json.dumps(event, ensure_ascii=rng.random() < 0.5)
        )
        line = {
            "log_path": rng.choice(log_paths),
            "line_no": line_no,
            "line_text": text,
            "received_at": NOON,
        }
        lines += [line] * rng.choice([1, 1, 1, 2])
    return lines


_DRAFTS = [
    "",
    "just text",
    "task: [",
    "task: []",
    "task: {file: a.csv}",
    "a: 1\n---\nb: 2",
    "task:\n- name: 2025-13-45",
    "task:\n- !!python/object/apply:os.getcwd []",
    "_defaults: 3\ntask:\n- a.csv\n-\n- {}",
    "_defaults: {schema: s, active: no, delimiter: 5}\r\ntask:\r\n- {file: a, file: b, name: 12, active: 'yes'}\r\n",
    'base: &base {delimiter: "\\t", truncate_before_load: On}\ntask:\n- <<: *base\n  name: >\n    día\n    uno\n',
]
