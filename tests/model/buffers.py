"""Reference model of how polls, webhooks, failure reports and acks update the buffer tables."""

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.model import bodies
from tests.model.bodies import (
    KEY_COLUMNS,
    greatest,
    is_later,
    select_columns,
    get_valid_requests,
)

NOW = datetime(2024, 1, 25, tzinfo=UTC)
TABLES = {
    "customer": "buffer_customers",
    "products": "buffer_products",
    "orders": "buffer_orders",
}


def copy_buffers(tables):
    return {
        entity: [dict(row) for row in tables[name]] for entity, name in TABLES.items()
    }


def index_rows_by_id(tables):
    return {
        (entity, row["heroku_id"]): {"entity": entity} | row
        for entity, rows in copy_buffers(tables).items()
        for row in rows
    }


def nulls_last(*names):
    return lambda row: [(row[name] is None, row[name]) for name in names]


def sort_by_delivery_order(rows):
    return sorted(rows, key=nulls_last("last_modified_date", "heroku_id"))


def is_pending(row, as_of=NOW):
    status = row["sync_status"]
    modified_at = row["last_modified_date"]
    if status == "synced":
        return is_later(modified_at, row["last_synced_date"])
    if status == "syncing":
        return modified_at is not None and modified_at <= as_of
    return status in (None, "not synced", "retry")


def get_business_key(entity, row):
    key = row["shop"], row[KEY_COLUMNS[entity]]
    return None if None in key else key


def escalate_status(status):
    return "failed" if status in ("retry", "failed") else "retry"


def claimed(status):
    return "retry" if status == "retry" else "syncing"


def build_order_items_lookup(tables):
    items_by_order = defaultdict(list)
    for item in sorted(tables["buffer_lineitems"], key=lambda item: item["id"]):
        if item["shop"] is not None and item["order_id"] is not None:
            items_by_order[item["shop"], item["order_id"]].append(item)
    return lambda row: items_by_order.get((row["shop"], row.get("id")), [])


def select_poll_rows(rows, poll, get_line_items):
    entity = poll["entity"]
    from_time = poll["fromtime"]
    remaining = poll["datalength"]
    tiebreakers = ["heroku_id", "shop", KEY_COLUMNS[entity]] + ["id"] * (
        entity == "orders"
    )
    for row in sorted(
        rows, key=nulls_last("sync_status", "last_modified_date", *tiebreakers)
    ):
        modified_at = row["last_modified_date"]
        if is_pending(row, poll["as_of"]) and (
            not from_time or (modified_at and modified_at >= from_time)
        ):
            if (
                remaining is not None
                and (remaining := remaining - 1 - len(get_line_items(row))) < 0
            ):
                return
            yield row


def claim_batch(rows, poll, get_line_items):
    """Claim rows in place and return the batch."""
    entity = poll["entity"]
    selected_rows = list(select_poll_rows(rows, poll, get_line_items))
    keys = {get_business_key(entity, row) for row in selected_rows} - {None}
    order_ids = {row.get("id") for row in selected_rows} - {None}
    orders = [dict(row) for row in rows if row.get("id") in order_ids]
    claimed_rows = [row for row in rows if get_business_key(entity, row) in keys]
    for row in claimed_rows:
        row["sync_status"] = claimed(row["sync_status"])
    return sort_by_delivery_order(
        orders if entity == "orders" else map(dict, claimed_rows)
    )


def get_sorted_polls(tables):
    return sorted(tables["poll_requests"], key=lambda poll: poll["seq"])


def replay_polls(tables):
    buffers = copy_buffers(tables)
    get_line_items = build_order_items_lookup(tables)
    for poll in get_sorted_polls(tables):
        for pos, row in enumerate(
            claim_batch(buffers[poll["entity"]], poll, get_line_items), 1
        ):
            yield poll | row | {
                "delivery_pos": pos,
                "item_count": len(get_line_items(row)),
            }


def stream_extract_rows(tables):
    rows = (row for row in replay_polls(tables) if row["entity"] != "orders")
    return [
        select_columns(row, "seq entity delivery_pos heroku_id sync_status")
        for row in rows
    ]


def stream_extract_orders(tables):
    rows = (row for row in replay_polls(tables) if row["entity"] == "orders")
    return [select_columns(row, "seq heroku_id sync_status item_count") for row in rows]


def concurrent_extract_claims(tables):
    buffers = copy_buffers(tables)
    get_line_items = build_order_items_lookup(tables)
    for poll in get_sorted_polls(tables):
        entity = poll["entity"]
        unclaimed_rows = [row for row in buffers[entity] if "taken" not in row]
        keys = {
            get_business_key(entity, row)
            for row in select_poll_rows(unclaimed_rows, poll, get_line_items)
        } - {None}
        for row in (
            row for row in unclaimed_rows if get_business_key(entity, row) in keys
        ):
            row["taken"] = True
            yield select_columns(
                poll | row, "seq entity heroku_id last_modified_date"
            ) | {
                "item_count": len(get_line_items(row)),
                "stored_status": claimed(row["sync_status"]),
            }


def document(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f'"{name}":{document(v)}' for name, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(document, value)) + "]"
    if isinstance(value, datetime):
        return f'"{value.astimezone(UTC).isoformat(timespec="microseconds")}"'
    return (
        f"{value:.2f}"
        if isinstance(value, Decimal)
        else json.dumps(value, ensure_ascii=False)
    )


def order_documents(tables):
    get_line_items = build_order_items_lookup(tables)
    for order in tables["buffer_orders"]:
        items = get_line_items(order)
        order_json = document(order | {"items": items or None})
        yield {
            "heroku_id": order["heroku_id"],
            "item_count": len(items),
            "document": order_json,
        }


def customer_json_batches(tables):
    customers = sort_by_delivery_order(tables["buffer_customers"])
    for shop in {row["shop"] for row in customers}:
        pending_rows = [
            row for row in customers if row["shop"] == shop and is_pending(row)
        ]
        batches = [
            pending_rows[start : start + 50]
            for start in range(0, len(pending_rows), 50)
        ] or [[]]
        for batch_no, rows in enumerate(batches, 1):
            yield {
                "shop": shop,
                "batch_no": batch_no,
                "row_count": len(rows),
                "body": document(rows),
            }


def customer_identity_groups(tables):
    customers = tables["buffer_customers"]
    rows_by_contact = defaultdict(list)

    def get_contact_keys(row):
        email = re.sub(
            "[A-Z]", lambda match: match[0].lower(), (row["email"] or "").strip(" ")
        )
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        return [
            contact for contact in [("email", email), ("phone", phone)] if contact[1]
        ]

    for row in customers:
        for contact in get_contact_keys(row):
            rows_by_contact[contact].append(row)
    visited_ids = set()
    for root in sorted(customers, key=lambda row: row["heroku_id"]):
        component, stack = [], [root]
        while stack:
            row = stack.pop()
            if row["heroku_id"] not in visited_ids:
                visited_ids.add(row["heroku_id"])
                component.append(row)
                stack += [
                    neighbor
                    for contact in get_contact_keys(row)
                    for neighbor in rows_by_contact.pop(contact, [])
                ]
        shop_count = len({row["shop"] for row in component} - {None})
        group_summary = {
            "group_id": root["heroku_id"],
            "group_size": len(component),
            "shop_count": shop_count,
        }
        yield from (
            select_columns(row, "heroku_id") | group_summary for row in component
        )


def parse_failure_elements(tables):
    for request, elements in get_valid_requests(
        tables["failure_reports"], bodies.failure_report
    ):
        for pos, element in enumerate(elements):
            yield request | element | {"pos": pos}


def failures(tables):
    """Deduplicate failures by (seq, heroku_id), keeping the first occurrence and dropping null IDs."""
    first_by_key = {}
    for element in parse_failure_elements(tables):
        if element["heroku_id"] is not None:
            first_by_key.setdefault((element["seq"], element["heroku_id"]), element)
    return list(first_by_key.values())


def group_by_row_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event["entity"], event["heroku_id"]].append(event)
    return groups


def apply_failure_reports(tables):
    reports = group_by_row_key(failures(tables))
    for key, row in index_rows_by_id(tables).items():
        row |= {"old_status": row["sync_status"], "reports": len(reports[key])}
        row |= dict.fromkeys(["failed_seq", "failed_at", "error_text"])
        for report in reports[key]:
            if row["sync_status"] == "retry":
                row |= {"failed_seq": report["seq"], "failed_at": report["received_at"]}
                row |= select_columns(report, "error_text")
            row["sync_status"] = escalate_status(row["sync_status"])
        yield row


def report_failures(tables):
    columns = "entity heroku_id old_status sync_status reports"
    return [select_columns(row, columns) for row in apply_failure_reports(tables)]


def dead_letter_rows(tables):
    columns = "entity heroku_id shop reports failed_seq failed_at error_text"
    return [
        select_columns(row, columns)
        for row in apply_failure_reports(tables)
        if row["sync_status"] == "failed"
    ]


def escalate_in_one_call(tables):
    for row in apply_failure_reports(tables):
        old_status = row["old_status"]
        is_reported = row["reports"] > 0
        row |= {
            "reported": is_reported,
            "sync_status": escalate_status(old_status) if is_reported else old_status,
        }
        yield select_columns(row, "entity heroku_id reported old_status sync_status")


def failure_report_ids(tables):
    rows_by_id = index_rows_by_id(tables)
    for element in parse_failure_elements(tables):
        row = rows_by_id.get((element["entity"], element["heroku_id"]), {})
        buffer_fields = {"shop": row.get("shop"), "sync_status": row.get("sync_status")}
        yield select_columns(element, "seq pos entity heroku_id") | {
            "matched": bool(row)
        } | buffer_fields


def sync_round_trip(tables):
    rows = copy_buffers(tables)["customer"]
    poll = {"entity": "customer", "as_of": NOW, "datalength": None, "fromtime": None}
    delivered_ids = {
        row["heroku_id"]
        for row in claim_batch(rows, poll, build_order_items_lookup(tables))
    }
    reports = group_by_row_key(failures(tables))
    acks = group_by_row_key(tables["delivery_acks"])
    for row in rows:
        key, row["delivered"] = ("customer", row["heroku_id"]), row[
            "heroku_id"
        ] in delivered_ids
        if row["delivered"] and reports[key]:
            row["sync_status"] = escalate_status(row["sync_status"])
        elif row["delivered"] and acks[key]:
            last_synced_date = greatest(
                ack["delivered_modified_date"] for ack in acks[key]
            )
            row |= {"sync_status": "synced", "last_synced_date": last_synced_date}
        row["pending_next"] = is_pending(row)
        yield select_columns(
            row, "heroku_id delivered sync_status last_synced_date pending_next"
        )


def buffer_status_history(tables):
    reports = group_by_row_key(failures(tables))
    acks = group_by_row_key(tables["delivery_acks"])
    for key, row in index_rows_by_id(tables).items():
        events = [(report["received_at"], 0, "failure") for report in reports[key]]
        events += {(ack["acked_at"], 1, "ack") for ack in acks[key]}
        status = row["sync_status"]
        for step_no, (event_time, kind_order, event_kind) in enumerate(
            sorted(events), 1
        ):
            old_status = status
            status = "synced" if event_kind == "ack" else escalate_status(status)
            event = {
                "step_no": step_no,
                "event_time": event_time,
                "event_kind": event_kind,
            }
            transition = {"status_before": old_status, "status_after": status}
            yield select_columns(row, "entity heroku_id") | event | transition


def stream_failure_recovery(tables):
    acks = group_by_row_key(tables["delivery_acks"])
    for report in failures(tables):
        window_start, window_end = report["received_at"], report[
            "received_at"
        ] + timedelta(hours=24)
        ack_times = [
            ack["acked_at"] for ack in acks[report["entity"], report["heroku_id"]]
        ]
        recovered_at = min(
            (
                acked_at
                for acked_at in ack_times
                if window_start < acked_at <= window_end
            ),
            default=None,
        )
        yield select_columns(report, "seq entity heroku_id received_at") | {
            "recovered_at": recovered_at
        }


def parse_webhook_records(tables):
    for request, records in get_valid_requests(
        tables["webhook_requests"], bodies.webhook
    ):
        for pos, record in enumerate(records):
            yield request | {"pos": pos}, record


class Upserter:
    """Upserts webhook records into the buffers in place, matching on business key."""

    def __init__(self, buffers):
        self.buffers = buffers
        self.by_key = defaultdict(list)
        for entity, rows in buffers.items():
            for row in rows:
                row["last_seq"] = None
                self.by_key[entity, get_business_key(entity, row)].append(row)

    def apply(self, request, record):
        """Upsert a record and return the inserted row, or None if existing rows were updated."""
        entity = request["entity"]
        new_row = record | {"last_seq": request["seq"]}
        matches = self.by_key[entity, get_business_key(entity, record)]
        if get_business_key(entity, record) is None or not matches:
            matches.append(new_row)
            self.buffers[entity].append(new_row)
            return new_row
        for row in matches:
            row |= new_row | select_columns(row, "heroku_id")
        return None


def apply_webhook_upserts(tables):
    upserter = Upserter(copy_buffers(tables))
    for request, record in parse_webhook_records(tables):
        upserter.apply(request, record)
    return upserter.buffers


def upsert_customers(tables):
    return apply_webhook_upserts(tables)["customer"]


def upsert_products(tables):
    return apply_webhook_upserts(tables)["products"]


def upsert_orders(tables):
    return apply_webhook_upserts(tables)["orders"]


def with_business_key(entity, row):
    value = row[KEY_COLUMNS[entity]]
    return row | {
        "entity": entity,
        "business_key": None if value is None else str(value),
    }


def stream_webhook_upserts(tables):
    state_columns = "sync_status last_modified_date last_synced_date last_seq"
    return [
        select_columns(
            with_business_key(entity, row),
            f"entity heroku_id shop business_key {state_columns}",
        )
        for entity, rows in apply_webhook_upserts(tables).items()
        for row in rows
    ]


def webhook_product_rows(tables):
    return [
        select_columns(request, "seq pos") | record
        for request, record in parse_webhook_records(tables)
        if request["entity"] == "products"
    ]


def webhook_stale_overwrites(tables):
    modified_at_by_key = {}
    for (entity, _), row in index_rows_by_id(tables).items():
        key = entity, get_business_key(entity, row)
        modified_at_by_key[key] = greatest(
            [modified_at_by_key.get(key), row["last_modified_date"]]
        )
    for request, record in parse_webhook_records(tables):
        entity = request["entity"]
        modified_at = record["last_modified_date"]
        key = entity, get_business_key(entity, record)
        if key[1] and is_later(modified_at_by_key.get(key), modified_at):
            row = (
                request
                | with_business_key(entity, record)
                | {"overwritten_date": modified_at_by_key[key]}
            )
            yield select_columns(
                row,
                "seq pos entity shop business_key last_modified_date overwritten_date",
            )
        modified_at_by_key[key] = modified_at


def webhook_delivery_latency(tables):
    acks = group_by_row_key(
        ack for ack in tables["delivery_acks"] if ack["delivered_modified_date"]
    )
    for request, record in parse_webhook_records(tables):
        received_at, modified_at = request["received_at"], record["last_modified_date"]
        ack_times = [
            ack["acked_at"]
            for ack in acks[request["entity"], record["heroku_id"]]
            if modified_at and ack["delivered_modified_date"] >= modified_at
        ]
        first_acked_at = min(
            (acked_at for acked_at in ack_times if acked_at >= received_at),
            default=None,
        )
        latency_ms = first_acked_at and (first_acked_at - received_at) // timedelta(
            milliseconds=1
        )
        change_event = select_columns(
            request | record, "seq pos entity heroku_id received_at"
        )
        yield change_event | {"acked_at": first_acked_at, "latency_ms": latency_ms}


def webhook_id_collisions(tables):
    upserter = Upserter(copy_buffers(tables))
    stored_rows = index_rows_by_id(tables)
    inserted_rows = (
        request | record
        for request, record in parse_webhook_records(tables)
        if upserter.apply(request, record)
    )
    for key, rows in group_by_row_key(inserted_rows).items():
        if key in stored_rows or len(rows) > 1:
            counts = {
                "stored_rows": int(key in stored_rows),
                "inserted_rows": len(rows),
            }
            yield select_columns(rows[0], "entity heroku_id") | counts | {
                "first_seq": rows[0]["seq"]
            }
