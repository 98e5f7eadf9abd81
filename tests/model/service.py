"""Reference model for request routing, traffic metrics and event replay across all logs."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate

from tests.model import bodies, buffers, mirror
from tests.model.bodies import greatest, select_columns, validate_requests

HOUR = timedelta(hours=1)


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def get_mirror_table_name(row):
    return ("mirror_sandbox." if row["sandbox"] else "mirror.") + row["entity"]


def route_requests(tables):
    for source, log_table, parser in [
        ("mirror", "mirror_requests", bodies.mirror_request),
        ("webhook", "webhook_requests", bodies.webhook),
        ("failure", "failure_reports", bodies.failure_report),
    ]:
        for request, elements, reason in validate_requests(tables[log_table], parser):
            target = (
                get_mirror_table_name(request)
                if source == "mirror"
                else "buffer." + request["entity"]
            )
            yield {
                "source": source,
                "seq": request["seq"],
                "target": target,
                "status_code": 500 if reason else 204,
                "reason": reason,
                "element_count": None if reason else len(elements),
            }


def failure_spikes(tables):
    counts = Counter(
        (f["entity"], truncate_to_hour(f["received_at"]))
        for f in buffers.failures(tables)
    )
    for (entity, hour), count in counts.items():
        baseline = sum(counts[entity, hour - lag * HOUR] for lag in range(1, 25)) / 24
        spike_metrics = {
            "baseline": baseline,
            "is_spike": count >= 5 and count > 4 * baseline,
        }
        yield {"entity": entity, "hour_start": hour, "failures": count} | spike_metrics


def stream_request_rates(tables):
    groups = defaultdict(list)
    group_columns = "sandbox entity http_method hour_start"
    for request, elements, _ in validate_requests(
        tables["mirror_requests"], bodies.mirror_request
    ):
        group = select_columns(
            request | {"hour_start": truncate_to_hour(request["received_at"])},
            group_columns,
        )
        groups[tuple(group.items())].append(
            (len((request["body"] or "").encode()), elements)
        )
    for group, requests in groups.items():
        body_sizes, parsed_bodies = zip(*requests)
        yield dict(group) | {
            "requests": len(requests),
            "refused": parsed_bodies.count(None),
            "elements": sum(len(elements or []) for elements in parsed_bodies),
            "body_bytes": sum(body_sizes),
            "max_body_bytes": max(body_sizes),
        }


def stream_resent_requests(tables):
    requests = {request["seq"]: request for request in tables["failure_reports"]}
    last_seen = {}
    for request in sorted(
        requests.values(), key=lambda r: (r["received_at"], r["seq"])
    ):
        previous = last_seen.get((request["entity"], request["body"]))
        if request["body"] is not None:
            last_seen[request["entity"], request["body"]] = request
        if previous and (
            gap := request["received_at"] - previous["received_at"]
        ) <= timedelta(minutes=10):
            resend_details = {
                "previous_seq": previous["seq"],
                "gap_ms": gap // timedelta(milliseconds=1),
            }
            yield select_columns(request, "seq entity received_at") | resend_details


def get_sorted_events(tables):
    """Return events in time order. The sort is stable, so the list order below breaks ties."""
    polls = []
    for entity in buffers.TABLES:
        entity_polls = [
            poll
            for poll in buffers.get_sorted_polls(tables)
            if poll["entity"] == entity
        ]
        polls += zip(
            accumulate((poll["as_of"] for poll in entity_polls), max), entity_polls
        )
    events = [
        *(
            (r["received_at"], "webhook", (r, row))
            for r, row in buffers.parse_webhook_records(tables)
        ),
        *(
            (failure["received_at"], "failure", failure)
            for failure in buffers.failures(tables)
        ),
        *((ack["acked_at"], "ack", ack) for ack in tables["delivery_acks"]),
        *((timestamp, "poll", poll) for timestamp, poll in polls),
    ]
    return [event[1:] for event in sorted(events, key=lambda event: event[0])]


def listed(target, row, poll_seq=None):
    state_columns = [
        "sync_status",
        "last_modified_date",
        "last_synced_date",
        "is_deleted",
    ]
    row_id = str(row.get("heroku_id", row.get("id")))
    identifiers = {"target": target, "poll_seq": poll_seq, "row_id": row_id}
    return identifiers | {name: row.get(name) for name in state_columns}


def replay_events(tables, state):
    """Apply all events to the buffers in ``state``, yielding ``(poll, row)`` for each claimed row."""
    order_items_lookup = buffers.build_order_items_lookup(tables)
    upserter = buffers.Upserter(state)
    rows_by_key = defaultdict(list)
    max_acked_dates = {}
    for entity, rows in state.items():
        for row in rows:
            rows_by_key[entity, row["heroku_id"]].append(row)
    for event_type, event in get_sorted_events(tables):
        if event_type == "webhook":
            if row := upserter.apply(*event):
                rows_by_key[event[0]["entity"], row["heroku_id"]].append(row)
        elif event_type == "poll":
            batch = buffers.claim_batch(
                state[event["entity"]], event, order_items_lookup
            )
            yield from ((event, row) for row in batch)
        elif event_type == "failure":
            for row in rows_by_key[event["entity"], event["heroku_id"]]:
                row["sync_status"] = buffers.escalate_status(row["sync_status"])
        else:
            key = event["entity"], event["heroku_id"]
            max_acked_dates[key] = greatest(
                [max_acked_dates.get(key), event["delivered_modified_date"]]
            )
            for row in rows_by_key[key]:
                row |= {
                    "sync_status": "synced",
                    "last_synced_date": max_acked_dates[key],
                }


def service_replay(tables):
    state = buffers.copy_buffers(tables)
    for poll, row in replay_events(tables, state):
        yield listed(f"batch.{poll['entity']}", row, poll["seq"])
    yield from (
        listed(f"buffer.{entity}", row)
        for entity, rows in state.items()
        for row in rows
    )
    yield from (
        listed(get_mirror_table_name(row), row)
        for row in mirror.stream_mirror_sync(tables)
    )


def serve_inbound_requests(tables):
    state = buffers.copy_buffers(tables)
    assert not list(
        replay_events(tables | {"poll_requests": [], "delivery_acks": []}, state)
    )
    rows = [
        row
        | {"area": "buffer", "entity": entity, "id": row[bodies.KEY_COLUMNS[entity]]}
        for entity in state
        for row in state[entity]
    ]
    for row in mirror.stream_mirror_sync(tables):
        rows.append(row | {"area": get_mirror_table_name(row).split(".")[0]})
    columns = """area entity heroku_id shop record_key sync_status last_modified_date
        last_synced_date created_date properties is_deleted"""
    for row in rows:
        key = {"record_key": None if row["id"] is None else str(row["id"])}
        yield select_columns(dict.fromkeys(columns.split()) | row | key, columns)


def replay_environment(tables, sandbox):
    """Replay polls in time order, interleaving failure reports only for the sandbox."""
    polls = sorted(
        tables["poll_requests"], key=lambda poll: (poll["as_of"], poll["seq"])
    )
    tables = tables | {
        "poll_requests": [poll | {"seq": seq} for seq, poll in enumerate(polls)],
        "failure_reports": tables["failure_reports"] * sandbox,
        "webhook_requests": [],
        "delivery_acks": [],
    }
    state = buffers.copy_buffers(tables)
    delivery_counts = Counter(
        (poll["entity"], row["heroku_id"]) for poll, row in replay_events(tables, state)
    )
    report_counts = Counter(
        (failure["entity"], failure["heroku_id"])
        for failure in buffers.failures(tables)
    )
    for entity, rows in state.items():
        for row in rows:
            key = entity, row["heroku_id"]
            counts = {"deliveries": delivery_counts[key], "reports": report_counts[key]}
            identifiers = {"sandbox": sandbox, "entity": entity}
            yield identifiers | select_columns(row, "heroku_id sync_status") | counts


def salvage_refused_requests(tables):
    for source, log_table, parser, id_field in [
        ("mirror", "mirror_requests", bodies.mirror_request, "Id"),
        ("webhook", "webhook_requests", bodies.webhook, "heroku_id"),
        ("failure", "failure_reports", bodies.failure_report, "HerokuId__c"),
    ]:
        rejected = [
            r
            for r, _, reason in validate_requests(tables[log_table], parser)
            if reason not in (None, "bad_route")
        ]
        for request, values in bodies.get_valid_requests(
            rejected, lambda r: bodies.parse_elements(r["body"])
        ):
            if (source, request["entity"]) == ("webhook", "customer"):
                continue
            key_counts = Counter()
            for pos, value in enumerate(values):
                [(_, records, error)] = validate_requests(
                    [request | {"body": f"[{value.written}]"}], parser
                )
                key = records and records[0].get("id")
                if records and source == "webhook":
                    key = buffers.get_business_key(request["entity"], records[0])
                key_counts[key] += 1
                yield {
                    "source": source,
                    "seq": request["seq"],
                    "pos": pos,
                    "record_id": bodies.text(bodies.field(value, id_field)),
                    "fault": error,
                    "resend_no": (
                        None if error else 1 if key is None else key_counts[key]
                    ),
                }
