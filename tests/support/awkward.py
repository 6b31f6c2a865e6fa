"""A small synthetic dataset covering the edge cases that the table schemas allow."""

from __future__ import annotations

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import product

from tests.support.samples import (
    BAD_TIME,
    BASE_PLAN,
    FANS,
    HIGH_PLAN,
    PUMPS,
    plan_file,
    series_file,
)

INF, NAN = float("inf"), float("nan")

# DST starts on this day in the strict session's time zone: clocks skip from 02:00 to 02:30.
DST_START_DAY = datetime(2019, 10, 6)

LONG_KEY = "k" * 51

FILES = {
    series_file("1y_base"): PUMPS,
    series_file(
        "1y_base_v2"
    ): "Time;Pump_North.Flow;Objective\n0;9;1\n0;9;2\n;4;3\n-1.25;inf;4\n",
    series_file("1y_high"): FANS,
    series_file("1y_HIGH"): "Time\n0\nNA\n",
    series_file("_nameless"): "Time;A_B.c\n1;2\n",
    series_file(""): "\ufeff\n \t\nTime;A_B.c\n\n1;3\n",
    series_file("2d_a b+c%20d"): "\ufeffTime;A_B.c;A_B.c;Time;A_B.c\n1;2;3;4;2\n5;6\n",
    series_file("2d_12:30"): "Time;A_B.c\n24026400;1\n24027300;2\n",
    series_file(
        "2d_[x]{y}*?#"
    ): '"Time";"A_B;x.c";A_"q".d;NA\n"1";"a; ""b""";say ""x"";" 4 "\n2;"";#N/A;.5\n',
    series_file(
        "2d_é😀"
    ): "Time;S_A.a;S_A.b;S_A.c;S_A.d;S_A.e;S_A.f\n1;True;1;0;TRUE;;-0.0\n2;false;0;1;true;;0\n",
    series_file(
        "2d_text"
    ): "Time;T_A.a;T_A.b;T_A.c;T_A.d;T_A.e\n1;x;1;1.0;True;\n2;1;x;x;;true\n",
    series_file(
        "2d_numbers"
    ): "Time;N_A.a\n1;3d\n2;0x1F\n3;1e400\n4;-Infinity\n5;6.\n6;+2.5E+1\n7;٣\n8; \n9;1,5\n",
    series_file("2d_pruned"): "Time;Z_A.a;Z_A.b\n1;0;1\n",
    series_file(
        "2d_long"
    ): f"Time;L_A.{'😀' * 100};L_A.{'x' * 101}\n1;{'y' * 9000};2\n",
    series_file(f"2d_{LONG_KEY}"): "Time;A_B.c\n1;2\n",
    series_file("3d_old"): BAD_TIME,
    series_file("3d_far"): "Time;A_B.c\n7e9;1\ninf;2\nTrue;3\n6999999999;4\n",
    series_file("3d_ragged"): "time;A_B.c\n1;2;\n1;2;3;4\n1\n",
    series_file("3d_notime"): " Time;A_B.c\n1;2\n",
    series_file("3d_bare"): "Time;A_B.c;A_B.d\n",
    series_file("3d_blank"): " \n\t\n",
    series_file("3d_void"): "",
    plan_file("1y_base"): BASE_PLAN,
    plan_file(
        "1y_base_again"
    ): "Model;Indicator\nPump_North;Installed power\nFan_;NA\n",
    plan_file("1y_high"): HIGH_PLAN,
    plan_file("3d_old"): (
        'Model;Value;note;Note;a.b`c;" x,""y"" ";Duration;Value;Time\n'
        '\u00a0#A_B\t;True;1;2;3; lead, "trail" ;9y;v;soon\n'
        "_;false;\\;é\n"
    ),
    plan_file(
        "2d_"
    ): f"Model;Unit;Alias\nA;{'u' * 51};a\nB;u;{'a' * 100}\n{'c' * 501};u;a\n",
    plan_file("3d_nomodel"): "model;Value\nA;1\n",
    plan_file("3d_clash"): "Model;Zone\nA;B\n",
    plan_file("3d_bare"): "Model;Only here\n",
    plan_file(".hidden"): HIGH_PLAN,
    plan_file("old/1y_high"): BASE_PLAN,
    plan_file("year=2019/1y_base"): HIGH_PLAN,
    "1y_base_results_plan.csv": HIGH_PLAN,
    "notes.csv": "a;b\n",
    "solver.log": "done\n",
}

SCENARIOS = [
    (2, "1y", "base"),
    (3, "1y", "high"),
    (5, "1y", "base"),
    (7, "3d", "old"),
    (8, "1y", "high "),
    (10, "", ""),
    (11, "1y", "empty"),
    (15, "1y", "high"),
]

_RUN_KEYS = [
    ("1y", "base"),
    ("1y", "high"),
    ("1y", "new"),
    ("1y", "new "),
    ("", ""),
    ("1y", LONG_KEY),
]
_TEXTS = ["1", "1.0", " 2 ", "-0", "inf", "NaN", "", "True", "3d", "1e3", "\t4", None]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    files = [
        (9 * n, f"data/{name}", DST_START_DAY + timedelta(hours=n % 2))
        for n, name in enumerate(FILES)
    ]
    lines = [
        (file_id, 9_000 * line_index - 9_001, line)
        for (file_id, _, _), text in zip(files, FILES.values())
        for line_index, line in enumerate(text.split("\n")[:-1])
    ]
    replies = [" r\t", "replace", "R", None, "r"]
    modes = ["replace", None, "upload", "Replace", "replace", None]
    batches = [
        (9 - n, mode, DST_START_DAY + timedelta(hours=n // 2))
        for n, mode in enumerate(modes)
    ]

    def generate_staged_rows(*column_choices: list) -> Iterator[tuple]:
        for _ in range(150):
            received_at = DST_START_DAY + timedelta(minutes=15 * rng.randrange(20))
            row = (
                rng.choice(batches)[0],
                *map(rng.choice, column_choices),
                *rng.choice(_RUN_KEYS),
                received_at,
            )
            yield from [row] * rng.choice([1, 1, 2])

    labels = ["Wind", "Wind", "wind", "Wind ", None, "😀" * 100, "x" * 101]
    timestamps = [
        DST_START_DAY + timedelta(minutes=135),
        DST_START_DAY,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        None,
    ]
    return {
        "result_files": [
            *files,
            (1, "elsewhere/" + plan_file("1y_base"), DST_START_DAY),
        ],
        "result_lines": lines,
        "operator_replies": [
            (file[0], replies[n % 5]) for n, file in enumerate(files) if n % 7 != 6
        ],
        "load_batches": batches,
        "staged_series": list(
            generate_staged_rows(timestamps, labels, ["North", None], ["Power"], _TEXTS)
        ),
        "staged_plans": list(
            generate_staged_rows(
                labels,
                ["", None],
                ["Cost", None, "i" * 501],
                _TEXTS,
                ["EUR", None, "u" * 51],
                ["a", None],
            )
        ),
        "scenarios": SCENARIOS,
        "timeseries_facts": _assign_ids(_generate_readings(rng), rng),
        "plan_facts": _assign_ids(_generate_plan_facts(rng), rng),
    }


def _generate_readings(rng: random.Random) -> Iterator[tuple]:
    hours = [
        *range(-30, 30),
        2.25,
        2.500001,
        24 * 20,
        24 * 20 + 23.75,
        24 * 21,
        24 * 70,
    ]
    for scenario_id, zone in product([2, 3, 5, 7, 15], ["North", "north "]):
        origin = datetime(1970, 1, 1) if scenario_id == 7 else DST_START_DAY
        for hour in hours:
            ts = origin + timedelta(hours=hour)
            power = rng.choice([0.0, -1.0, 2.0, 3.5, 8.25, 20.0])
            signals = {
                ("Wind", "Power"): power,
                ("Wind", "Output"): 1e6 + 3 * power + rng.random(),
                ("Solar", "Power"): 2.0,
                ("Solar", "Output"): 0.1,
                ("Grid", "Power"): rng.choice([power, power, None, INF, NAN, -0.0]),
                ("Grid", "Output"): 0.1,
                ("nan", "nan"): None,
            }
            for (component, parameter), val in signals.items():
                for _ in range(rng.choice([0, *[1] * 30, 2, 2])):
                    yield ts, component, zone, parameter, val, scenario_id
            if rng.random() < 0.1:
                yield ts, "Grid", zone, "Power", rng.choice([None, 7.0]), scenario_id
            if hour % 5 == 0 and hour > -20:
                price_offset = (
                    scenario_id // 4 if zone == "North" else (scenario_id + 1) // 4
                )
                yield ts, "Grid", zone, "Price", float(hour + price_offset), scenario_id
    yield DST_START_DAY, "Lone", "North", "Power", 1.0, 10


def _generate_plan_facts(rng: random.Random) -> Iterator[tuple]:
    indicators = [
        "Installed size",
        "Capital cost",
        "Operating cost",
        "Running time",
        "Other",
    ]
    for scenario_id in [2, 3, 5, 8, 10, 15]:
        for component, zone, indicator in product(
            ["Wind", "", None], ["North", None], indicators
        ):
            for _ in range(rng.choice([0, 1, 1, 2])):
                val = rng.choice([0.0, 5.0, 5.0, -5.0, 12.5, None, INF, NAN])
                unit = (
                    "MW"
                    if indicator == "Installed size"
                    else rng.choice(["EUR", "kEUR", "eur", None])
                )
                yield component, zone, indicator, val, unit, None, scenario_id
        for indicator in ["Total cost", "Emissions"]:
            val = None if scenario_id == 8 else rng.choice([1.0, 2.0])
            yield "System", "Central", indicator, val, "EUR", "alias", scenario_id


def _assign_ids(rows: Iterator[tuple], rng: random.Random) -> list[tuple]:
    shuffled_rows = list(rows)
    rng.shuffle(shuffled_rows)
    return [(3 * index, *row) for index, row in enumerate(shuffled_rows)]
