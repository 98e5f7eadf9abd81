"""Reference model for mirror upserts and deletes, and the reports derived from them."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

from tests.model import bodies
from tests.model.bodies import (
    MalformedRequestError,
    field,
    is_later,
    normal,
    serialize_normalized_object,
    select_columns,
    text,
)

KEY_COLUMNS = "sandbox entity id"
ENVELOPE_COLUMNS = "created_date last_modified_date is_deleted"
VALUE_COLUMNS = "created_date last_modified_date properties is_deleted"
FOREIGN_KEYS = {"ParentId": "account", "AccountId": "account", "OrderId": "order"}


def key_of(row):
    return row["sandbox"], row["entity"], row["id"]


def load_stored_records(tables):
    rows = {}
    for row in tables["mirror_records"]:
        value = bodies.parse(row["properties"])
        rows[key_of(row)] = row | {"value": value, "fields": value.content, "seq": None}
    return rows


def serialize_properties(row):
    return row | {"properties": serialize_normalized_object(row["fields"])}


def parse_request_records(tables, method=None):
    """Yield each POST record and DELETE ID from valid requests, in order, with its request columns."""
    for request, elements in bodies.get_valid_requests(
        tables["mirror_requests"], bodies.mirror_request
    ):
        if method in (None, request["http_method"]):
            for pos, element in enumerate(elements):
                values = (
                    element if request["http_method"] == "POST" else {"id": element}
                )
                yield request | {"pos": pos} | values


def classify_upsert(existing, incoming):
    if existing is None:
        return "inserted"
    if existing["last_modified_date"] is None:
        return "frozen"
    if incoming["last_modified_date"] is None:
        return "undated"
    return (
        "stale"
        if incoming["last_modified_date"] < existing["last_modified_date"]
        else "updated"
    )


def replay_changes(tables, changes):
    """Return the final rows by key, and each upsert with its outcome and before/after images."""
    rows, steps = load_stored_records(tables), []
    for change in changes:
        key = key_of(change)
        existing = rows.get(key)
        if change["http_method"] == "DELETE":
            if existing:
                rows[key] = existing | {"is_deleted": True, "seq": change["seq"]}
            continue
        outcome = classify_upsert(existing, change)
        if accepted := outcome in ("inserted", "updated"):
            rows[key] = change | {
                "fields": (existing["fields"] if existing else {}) | change["fields"]
            }
        result = {
            "outcome": outcome,
            "accepted": accepted,
            "before": existing,
            "after": rows[key],
        }
        steps.append(change | result)
    return rows, steps


def group_steps_by_key(tables):
    groups = defaultdict(list)
    for step in replay_changes(tables, parse_request_records(tables, "POST"))[1]:
        groups[key_of(step)].append(step)
    return groups


def mirror_upsert(tables):
    rows, _ = replay_changes(tables, parse_request_records(tables, "POST"))
    return [
        select_columns(serialize_properties(row), f"{KEY_COLUMNS} {VALUE_COLUMNS}")
        for row in rows.values()
    ]


def mirror_replay_with_deletes(tables):
    for row in replay_changes(tables, parse_request_records(tables))[0].values():
        yield select_columns(
            serialize_properties(row), f"{KEY_COLUMNS} {VALUE_COLUMNS}"
        ) | {"last_seq": row["seq"]}


def stream_mirror_sync(tables):
    return [
        select_columns(row, f"{KEY_COLUMNS} {VALUE_COLUMNS}")
        for row in mirror_replay_with_deletes(tables)
    ]


def mirror_delete(tables):
    rows, _ = replay_changes(tables, parse_request_records(tables, "DELETE"))
    return [
        select_columns(row, f"{KEY_COLUMNS} {VALUE_COLUMNS}") for row in rows.values()
    ]


def mirror_weekly_snapshots(tables):
    changes = list(parse_request_records(tables))
    for as_of in (datetime(2024, 2, day, tzinfo=UTC) for day in (1, 8, 15)):
        rows, _ = replay_changes(
            tables, [c for c in changes if c["received_at"] < as_of]
        )
        yield from (
            {"as_of": as_of}
            | select_columns(serialize_properties(r), f"{KEY_COLUMNS} {VALUE_COLUMNS}")
            for r in rows.values()
        )


def mirror_change_rows(tables):
    return [
        select_columns(
            serialize_properties(r), f"seq pos {KEY_COLUMNS} {VALUE_COLUMNS}"
        )
        for r in parse_request_records(tables, "POST")
    ]


def mirror_change_outcomes(tables):
    for step in replay_changes(tables, parse_request_records(tables, "POST"))[1]:
        existing_date = step["before"] and step["before"]["last_modified_date"]
        dates = {"record_date": step["last_modified_date"], "held_date": existing_date}
        yield select_columns(step, f"seq pos {KEY_COLUMNS}") | dates | select_columns(
            step, "outcome"
        )


def merged(versions):
    return {
        name: value for version in versions for name, value in version["fields"].items()
    }


def mirror_log_compaction(tables):
    for steps in group_steps_by_key(tables).values():
        if accepted := [step for step in steps if step["accepted"]]:
            yield select_columns(accepted[-1], f"{KEY_COLUMNS} {ENVELOPE_COLUMNS}") | {
                "patch": serialize_normalized_object(merged(accepted)),
                "accepted_records": len(accepted),
                "last_seq": accepted[-1]["seq"],
            }


def mirror_rebuild_by_date(tables):
    versions = defaultdict(
        list, {key: [row] for key, row in load_stored_records(tables).items()}
    )
    for record in parse_request_records(tables, "POST"):
        versions[key_of(record)].append(record)
    for history in versions.values():
        history.sort(
            key=lambda v: (v["last_modified_date"] is not None, v["last_modified_date"])
        )
        row = serialize_properties(
            history[-1] | {"fields": merged(history), "versions": len(history)}
        )
        yield select_columns(row, f"{KEY_COLUMNS} {VALUE_COLUMNS} versions")


def mirror_version_history(tables):
    versions = defaultdict(
        list, {key: [row] for key, row in load_stored_records(tables).items()}
    )
    for key, steps in group_steps_by_key(tables).items():
        versions[key] += [step["after"] for step in steps if step["accepted"]]
    for history in versions.values():
        for version_no, (row, next_version) in enumerate(
            zip(history, [*history[1:], None]), 1
        ):
            row = serialize_properties(row) | {
                "version_no": version_no,
                "valid_from": row["last_modified_date"],
                "valid_to": next_version and next_version["last_modified_date"],
                "is_current": next_version is None,
            }
            validity_columns = "valid_from valid_to is_current"
            yield select_columns(
                row,
                f"{KEY_COLUMNS} version_no seq {validity_columns} is_deleted properties",
            )


def mirror_property_changes(tables):
    for step in replay_changes(tables, parse_request_records(tables, "POST"))[1]:
        old_fields = step["before"]["fields"] if step["before"] else {}
        for name, value in step["fields"].items():
            old = normal(old_fields[name]) if name in old_fields else None
            new = normal(value)
            if step["accepted"] and old != new:
                change = {"property_name": name, "old_value": old, "new_value": new}
                yield select_columns(step, f"{KEY_COLUMNS} seq") | change


def mirror_property_lineage(tables):
    steps_by_key = group_steps_by_key(tables)
    for key, row in replay_changes(tables, parse_request_records(tables, "POST"))[
        0
    ].items():
        for name, value in row["fields"].items():
            seqs = [
                s["seq"]
                for s in steps_by_key[key]
                if s["accepted"] and name in s["fields"]
            ]
            lineage = {"source_seq": max(seqs, default=None), "writes": len(seqs)}
            yield select_columns(row, KEY_COLUMNS) | {
                "property_name": name,
                "value_json": normal(value),
            } | lineage


def mirror_lost_properties(tables):
    for steps in group_steps_by_key(tables).values():
        for name in merged(steps).keys() - steps[-1]["after"]["fields"].keys():
            dropped_steps = [step for step in steps if name in step["fields"]]
            yield select_columns(steps[0], KEY_COLUMNS) | {
                "property_name": name,
                "value_json": normal(dropped_steps[-1]["fields"][name]),
                "dropped_records": len(dropped_steps),
                "last_seq": dropped_steps[-1]["seq"],
            }


def mirror_resurrections(tables):
    for step in replay_changes(tables, parse_request_records(tables))[1]:
        before = step["before"]
        is_deleted = step["is_deleted"]
        if step["outcome"] == "updated" and before["is_deleted"] and not is_deleted:
            cause = {"deleted_seq": before["seq"], "by_omission": is_deleted is None}
            yield select_columns(step, f"{KEY_COLUMNS} seq") | cause


def stream_mirror_staleness(tables):
    for steps in group_steps_by_key(tables).values():
        lateness_seconds = [
            (s["before"]["last_modified_date"] - s["last_modified_date"])
            // timedelta(seconds=1)
            for s in steps
            if s["outcome"] == "stale"
        ]
        yield select_columns(
            steps[-1]["after"], f"{KEY_COLUMNS} last_modified_date"
        ) | {
            "accepted_records": sum(step["accepted"] for step in steps),
            "dropped_records": sum(not step["accepted"] for step in steps),
            "max_late_seconds": max(lateness_seconds, default=None),
        }


def deletion_outcomes(tables):
    deleted_flags = {
        key: row["is_deleted"] for key, row in load_stored_records(tables).items()
    }
    for deletion in parse_request_records(tables, "DELETE"):
        key, outcome = key_of(deletion), "unknown"
        if key in deleted_flags:
            outcome, deleted_flags[key] = (
                "already_deleted" if deleted_flags[key] else "flagged"
            ), True
        yield select_columns(deletion, f"seq pos {KEY_COLUMNS}") | {"outcome": outcome}


def join_environments(tables):
    rows = load_stored_records(tables)
    for join_key in {key[1:] for key in rows}:
        yield rows.get((False, *join_key)), rows.get((True, *join_key))


def mirror_refresh_sandbox(tables):
    for production, sandbox in join_environments(tables):
        action = classify_upsert(sandbox, production) if production else "untouched"
        if action == "updated":
            sandbox = production | {"fields": merged([sandbox, production])}
        elif action in ("frozen", "undated", "stale"):
            action = "kept"
        row = serialize_properties(sandbox or production) | {"action": action}
        yield select_columns(row, f"entity id action {VALUE_COLUMNS}")


def mirror_sandbox_diff(tables):
    for production, sandbox in join_environments(tables):
        finding = "production_only" if production else "sandbox_only"
        column_diff_count = None
        property_diff_count = None
        if production and sandbox:
            column_diff_count = sum(
                production[name] != sandbox[name] for name in ENVELOPE_COLUMNS.split()
            )
            left, right = (
                {(name, normal(value)) for name, value in row["fields"].items()}
                for row in (production, sandbox)
            )
            property_diff_count = len({name for name, _ in left ^ right})
            finding = (
                "different" if column_diff_count or property_diff_count else "equal"
            )
        counts = {
            "differing_columns": column_diff_count,
            "differing_properties": property_diff_count,
        }
        yield select_columns(production or sandbox, "entity id") | {
            "finding": finding
        } | counts


def mirror_namespace_tables(tables):
    for row in tables["mirror_records"]:
        if re.fullmatch("[a-z][a-z0-9_]{0,62}", row["entity"]):
            namespace = "mirror_sandbox" if row["sandbox"] else "mirror"
            yield {"namespace": namespace} | select_columns(
                row, f"entity id {VALUE_COLUMNS}"
            )


def attempt(parser, row, name):
    """Parse a property and return ``(value, is_malformed)``."""
    try:
        return parser(field(row["value"], name)), False
    except MalformedRequestError:
        return None, True


def mirror_envelope_drift(tables):
    column_mappings = [
        ("created_date", "CreatedDate", bodies.date),
        ("last_modified_date", "LastModifiedDate", bodies.date),
        ("is_deleted", "IsDeleted", bodies.flag),
    ]
    for row in load_stored_records(tables).values():
        for column, name, parser in column_mappings:
            value, is_malformed = attempt(parser, row, name)
            problems = {
                "unreadable": is_malformed,
                "column_null": row[column] is None,
                "property_null": value is None,
                "different": True,
            }
            if is_malformed or value != row[column]:
                problem = next(
                    problem for problem, applies in problems.items() if applies
                )
                yield select_columns(row, KEY_COLUMNS) | {
                    "column_name": column,
                    "problem": problem,
                }


def mirror_schema_drift(tables):
    occurrences = defaultdict(list)
    for row in [
        *load_stored_records(tables).values(),
        *parse_request_records(tables, "POST"),
    ]:
        for name, value in row["fields"].items():
            occurrences[row["sandbox"], row["entity"], name, value.kind].append(
                row["seq"]
            )
    stored_names = {key[:3] for key, seqs in occurrences.items() if None in seqs}
    for key, seqs in occurrences.items():
        change_seqs = [seq for seq in seqs if seq is not None]
        drift_type = "new_type" if key[:3] in stored_names else "new_name"
        yield dict(zip(["sandbox", "entity", "property_name", "json_type"], key)) | {
            "stored_rows": seqs.count(None),
            "change_records": len(change_seqs),
            "first_seq": min(change_seqs, default=None),
            "drift": "known" if None in seqs else drift_type,
        }


def get_active_production_records(tables, entity):
    rows = load_stored_records(tables).values()
    return [
        r
        for r in rows
        if r["entity"] == entity and not r["sandbox"] and not r["is_deleted"]
    ]


def mirror_typed_accounts(tables):
    for row in get_active_production_records(tables, "account"):
        value = row["value"]
        address = field(row["value"], "Address")
        parsed_fields = {
            "heroku_id": attempt(bodies.rounded, row, "HerokuId__c"),
            "points": attempt(bodies.rounded, row, "Points__c"),
            "opt_in": attempt(bodies.flag, row, "OptIn__c"),
        }
        yield select_columns(row, "id last_modified_date") | {
            "account_name": text(field(value, "Name")),
            "email": text(field(value, "Email__c")),
            "parent_id": text(field(value, "ParentId")),
            "city": text(field(address, "city")),
            "country": text(field(address, "country")),
            **{name: result for name, (result, _) in parsed_fields.items()},
            "bad_fields": sum(
                is_malformed for _, is_malformed in parsed_fields.values()
            ),
        }


def buffer_mirror_reconciliation(tables):
    for entity, table, key_column, mirror_entity, key_property in [
        ("customer", "buffer_customers", "email", "account", "Email__c"),
        ("products", "buffer_products", "sku", "product", "Sku__c"),
    ]:
        buffer_by_id = {row["heroku_id"]: row for row in tables[table]}
        mirror_by_id = defaultdict(list)
        for record in get_active_production_records(tables, mirror_entity):
            mirror_by_id[attempt(bodies.rounded, record, "HerokuId__c")[0]].append(
                record
            )
        for row_id in (buffer_by_id.keys() | mirror_by_id.keys()) - {None}:
            row, records = buffer_by_id.get(row_id), mirror_by_id[row_id]
            if row is None:
                finding = "no_buffer_row"
            elif len(records) > 1:
                finding = "duplicated"
            elif not records:
                finding = "missing" if row["sync_status"] == "synced" else "not_sent"
            else:
                keys_match = (
                    text(field(records[0]["value"], key_property)) == row[key_column]
                )
                finding = "match" if keys_match else "key_differs"
            min_mirror_id = min((record["id"] for record in records), default=None)
            result = {
                "mirror_rows": len(records),
                "mirror_id": min_mirror_id,
                "finding": finding,
            }
            yield {"entity": entity, "heroku_id": row_id} | result


def get_references(row):
    targets = {name: text(field(row["value"], name)) for name in FOREIGN_KEYS}
    return {
        n: (row["sandbox"], FOREIGN_KEYS[n], id_)
        for n, id_ in targets.items()
        if id_ is not None
    }


def mirror_dangling_references(tables):
    rows = load_stored_records(tables)
    for row in rows.values():
        for name, target in get_references(row).items():
            if not row["is_deleted"] and (
                target not in rows or rows[target]["is_deleted"]
            ):
                reference = {"property_name": name, "target_id": target[2]}
                problem = "deleted" if target in rows else "missing"
                yield select_columns(row, KEY_COLUMNS) | reference | {
                    "problem": problem
                }


def mirror_account_roots(tables):
    rows = load_stored_records(tables)
    for start in (key for key in rows if key[1] == "account"):
        key, visited = start, set()
        while (
            key not in visited
            and (parent := get_references(rows[key]).get("ParentId")) in rows
        ):
            visited.add(key)
            key = parent
        root_result = {"root_id": key[2], "depth": len(visited), "in_loop": False}
        cycle_result = {"root_id": None, "depth": None, "in_loop": True}
        yield select_columns(rows[start], "sandbox id") | (
            cycle_result if key in visited else root_result
        )


def mirror_cascade_delete(tables):
    rows = load_stored_records(tables)
    deleted_keys = {key_of(row) for row in mirror_delete(tables) if row["is_deleted"]}
    frontier, hops = {key: key[2] for key in deleted_keys}, 0
    while frontier:
        for key, origin_id in frontier.items():
            yield select_columns(rows.pop(key), KEY_COLUMNS) | {
                "hops": hops,
                "origin_id": origin_id,
            }
        candidate_origins = {
            key: [
                frontier[target]
                for target in get_references(row).values()
                if target in frontier
            ]
            for key, row in rows.items()
        }
        frontier, hops = {
            key: min(origin_ids)
            for key, origin_ids in candidate_origins.items()
            if origin_ids
        }, hops + 1


def stream_mirror_edit_bursts(tables):
    bursts, open_bursts = [], {}
    for record in sorted(
        parse_request_records(tables, "POST"), key=lambda record: record["received_at"]
    ):
        key = key_of(record)
        received_at = record["received_at"]
        if key not in open_bursts or is_later(
            received_at, open_bursts[key]["last_at"] + timedelta(minutes=30)
        ):
            open_bursts[key] = select_columns(record, KEY_COLUMNS) | {
                "first_at": received_at
            }
            bursts.append(open_bursts[key])
        open_bursts[key] |= {
            "last_at": received_at,
            "change_count": open_bursts[key].get("change_count", 0) + 1,
        }
    return bursts


def hot_mirror_records(tables):
    counts = Counter(map(key_of, parse_request_records(tables, "POST")))
    total = counts.total()
    return [
        dict(zip(KEY_COLUMNS.split(), key))
        | {"estimated_changes": count, "total_changes": total}
        for key, count in counts.items()
        if count * 1000 >= total
    ]
