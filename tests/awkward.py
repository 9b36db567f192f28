"""Small synthetic tables with dense coverage of query edge cases."""

import random
from datetime import date, timedelta

from tests.support import make_feed_action, utc_time, day, message

HOT_USER = 7
USERS = [-5, 0, 1, 2**63 - 1, -(2**63), *range(10, 45)]
ATTRIBUTES = {
    "os": ["iOS"] * 6
    + ["Android"] * 6
    + [None, "", "ios", "Android ", "unknown", "all"],
    "source": ["ads"] * 4 + ["organic"] * 4 + [None, "", "Ads", "zebra"],
    "gender": [0, 1, None],
    "age": [-1, 9, 10, 999, None],
}
COUNTRIES = ["Velmora"] * 5 + [
    None,
    "unknown",
    "",
    'a,"b"\nc',
    "Ａ",
    "\U0001f600",
    "é",
    "é",
]
ACTIONS = ["view"] * 10 + ["like"] * 5 + [None, "", "View", "like "]

# Timestamps on the boundaries of the standard periods and windows.
BOUNDARY_TIMES = [
    "03-02 00:00",
    "03-22 00:00",
    "03-29 00:00",
    "04-05 00:00",
    "04-12 00:00",
    "04-19 00:00",
    "05-12 00:00",
    "05-18 17:45",
    "05-18 18:00",
    "05-19 00:00",
    "05-19 17:45",
    "05-19 18:00",
    "05-20 00:00",
]
EMPTY_DATES = [day("03-10"), day("03-11"), day("04-08"), day("04-15"), day("05-14")]

# Synthetic values for building malformed lines: each replaces one field of a valid line.
EDGE_CASE_NUMBERS = [
    "",
    " 1",
    "+1",
    "1.0",
    "1e3",
    "２",
    "9" * 19,
    "1\n",
    "-",
    "\\N",
    "-0",
    "0" * 30 + "7",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-30 00:00:00",
    "2024-05-20 24:00:00",
    "2024-05-20 23:59:60",
    "2024-5-20 01:02:03",
    "2024-05-20T01:02:03",
    "2024-05-20 01:02:03.0",
    "2024-05-20 01:02:03 ",
    "0000-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "0001-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "",
    "\\N",
]


def _random_timestamp(rng):
    draw = rng.random()
    if draw < 0.05:
        return utc_time(rng.choice(BOUNDARY_TIMES)) - timedelta(
            microseconds=rng.randint(0, 1)
        )
    if draw < 0.25:
        burst_start = utc_time(
            rng.choice(["05-17 17:40", "05-18 17:40", "05-19 17:40", "05-19 17:40"])
        )
        return burst_start + timedelta(seconds=30 * rng.randrange(50))
    return utc_time("02-28 00:00") + timedelta(minutes=rng.randrange(85 * 24 * 60))


def _generate_events(rng, count, make_row):
    events = []
    while len(events) < count:
        time = _random_timestamp(rng)
        if time.date() in EMPTY_DATES:
            continue
        user = HOT_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        fields = {name: rng.choice(values) for name, values in ATTRIBUTES.items()}
        event = make_row(user, time, fields)
        for _ in range(rng.choice([1] * 9 + [3])):
            delay = rng.choice([0, 0, 0, 0, 7, 31, 24 * 4, 24 * 45])
            events.append(event | {"loaded_at": time + timedelta(hours=delay)})
    return events


def _generate_raw_lines(header, valid_fields, numeric_indexes, time_index):
    def replace_field(index, text):
        return "\t".join([*valid_fields[:index], text, *valid_fields[index + 1 :]])

    valid_line = "\t".join(valid_fields)
    lines = [
        None,
        "",
        header,
        "user_id",
        valid_line,
        valid_line,
        valid_line + "\t",
        valid_line + valid_line,
        ",".join(valid_fields),
        " ",
    ]
    lines += [
        replace_field(index, text)
        for index in numeric_indexes
        for text in EDGE_CASE_NUMBERS
    ]
    lines += [
        replace_field(numeric_indexes[-1], str(2**31)),
        replace_field(0, str(-(2**63))),
    ]
    lines += [replace_field(time_index, text) for text in EDGE_CASE_TIMESTAMPS]
    lines += [
        replace_field(time_index + 1, text) for text in ("", "\\N", " \\N", '"iOS"')
    ]
    return [
        {"line_id": n, "file_name": f"part{n % 2}.tsv", "raw_line": line}
        for n, line in enumerate(lines)
    ]


def awkward_tables():
    rng = random.Random(5)

    def make_feed_row(user, time, fields):
        return make_feed_action(
            user,
            time,
            rng.choice(ACTIONS),
            post_id=rng.choice(
                [None, 77, 77, *[time.toordinal() // 3 * 10 + n for n in range(4)]]
            ),
            country=rng.choice(COUNTRIES),
            exp_group=rng.choice([user % 4] * 8 + [None, rng.randrange(4)]),
            **fields,
        )

    def make_message_row(user, time, fields):
        return message(
            user, rng.choice([None, user, 999, HOT_USER, *USERS[:12]]), time, **fields
        )

    # Two groups in which every user has a CTR of exactly one third, and one with likes but no views.
    constant_ctr_rows = [
        make_feed_action(100 + 10 * group + n, "04-02 12:00", action, exp_group=group)
        for group in (5, 6)
        for n in (1, 2, 7)
        for action in ["view", "view", "view", "like"] * n
    ]
    like_only_rows = [
        make_feed_action(user, "04-02 13:00", "like", exp_group=8)
        for user in (200, 201, 201)
    ]
    experiments = [
        ("aa", day("03-08"), day("03-21"), 0, 1),
        ("ab", day("03-15"), day("04-20"), 1, 2),
        ("ab", day("05-10"), day("05-10"), 1, 0),
        ("ab", day("05-13"), date.max, 3, 2),
        ("aa", day("06-10"), day("06-16"), 0, 2),
        ("aa", day("04-01"), day("04-30"), 2, 2),
        ("ab", day("04-30"), day("04-01"), 0, 1),
        ("ab", day("04-01"), day("04-03"), 5, 6),
        ("ab", day("04-01"), day("04-03"), 5, 0),
        ("ab", day("04-01"), day("04-03"), 8, 0),
        ("AA", day("04-01"), day("04-03"), 0, 9),
    ]
    campaigns = [
        ("ads", day("02-01"), day("02-03")),
        ("ads", day("02-27"), day("03-01")),
        ("ads", day("02-29"), day("03-04")),
        ("ads", day("03-09"), day("03-03")),
        ("ads", day("05-20"), date.max),
        ("flashmob", day("04-12"), day("04-18")),
        ("flashmob", day("04-15"), day("04-15")),
        ("flashmob", day("04-16"), day("04-30")),
        ("flashmob", day("05-15"), day("06-07")),
        ("Flashmob", day("03-20"), day("03-25")),
    ]
    time = "2024-05-20 01:02:03"
    return {
        "feed_actions": _generate_events(rng, 4_000, make_feed_row)
        + constant_ctr_rows
        + like_only_rows,
        "message_actions": _generate_events(rng, 1_200, make_message_row)
        + [message(1, None, "03-10 12:00")],
        "feed_lines": _generate_raw_lines(
            "user_id\tpost_id",
            ["1", "2", "view", time, "iOS", "ads", "Velmora", "0", "1", "30"],
            (0, 1, 9),
            3,
        ),
        "message_lines": _generate_raw_lines(
            "user_id\treceiver_id", ["1", "2", time, "iOS", "ads", "1", "30"], (0, 6), 2
        ),
        "experiments": [
            dict(
                zip(
                    (
                        "experiment_id",
                        "kind",
                        "start_date",
                        "end_date",
                        "control_group",
                        "test_group",
                    ),
                    (n, *e),
                )
            )
            for n, e in enumerate(experiments)
        ],
        "campaigns": [
            dict(zip(("campaign_id", "kind", "start_date", "end_date"), (n, *c)))
            for n, c in enumerate(campaigns)
        ],
    }
