"""Small synthetic source tables with edge cases: nulls, duplicates, ties and malformed text."""

import math
import random
from datetime import datetime, timedelta
from functools import cache

from rotorlake.schemas import CHANNELS, MEASURES
from tests.support import at, landing_lines

HOT_TURBINE = 77

STATUSES = (
    ["healthy"] * 4 + ["damaged"] * 3 + [None, "", " Damaged ", "HEALTHY", "défaut"]
)

# Synthetic test payloads, including deliberately malformed records.
SENSOR_PAYLOADS = [
    '{"AN3":1.5,"SPEED":2,"ID":1,"TIMESTAMP":"2020-06-30T23:59:59.999Z"}',
    '{"AN3":1.5,"SPEED":2,"ID":1,"TIMESTAMP":"2020-06-30T23:59:59.999Z"}',
    ' { "id" : 2, "an3" : -1e-3, "Timestamp" : "2020-07-01" } ',
    '{"ID":3,"TIMESTAMP":"2020-07-01 10:00:00+02:00","TORQUE":null}',
    '{"ID":77,"AN10":4}',
    '{"ID":"4","SPEED":1.0}',
    '{"ID":4.0}',
    '{"ID":9223372036854775808}',
    '{"ID":5,"AN4":"1.5"}',
    '{"ID":5,"AN4":true,"AN5":[1],"AN6":{"ID":1}}',
    '{"ID":5,"TIMESTAMP":"2020-02-30T00:00:00Z"}',
    '{"ID":5,"TIMESTAMP":1593561600}',
    '{"ID":6,"id":7,"SPEED":3}',
    '{"ID":6,"note":"Öl \\"ID\\": 8, }","Extra":null}',
    '{"ID":6,"nested":{"ID":9},"flag":false,"list":[1,2],"a.b":1}',
    '{"SPEED":1.25}',
    '{"ID":null}',
    "{}",
    '{"ID":7,"SPEED":1.',
    '{"ID":7}{"ID":8}',
    '[{"ID":7}]',
    "null",
    "",
    "   ",
]

POWER_PAYLOADS = [
    '{"turbine_id":1,"date":"2020-07-01T00:10:00.000Z","power":10.1,"wind_speed":5}',
    '{"turbine_id":1,"date":1593561600,"power":"NaN","wind_direction":"-Infinity"}',
    '{"turbine_id":"2","date":"2020-07-01","power":"3.5","theoretical_power_curve":7}',
    '{"TURBINE_ID":3,"power":1,"power":2,"other":{"power":3}}',
    '{"turbine_id":4.5,"date":"2020-13-01","power":1,"power":null}',
    '{"turbine_id":5,"power":',
    "17",
    " ",
]

EXTRACT_FILES = {
    ("sensor", "sensor-1.csv"): [
        "AN3,AN4,AN5,AN6,AN7,AN8,AN9,AN10,SPEED,TORQUE,ID,TIMESTAMP",
        "0.1,2,3,4,5,6,7,8,9.5,,1,2020-07-01T00:00:00.123456Z",
        "0.1,2,3,4,5,6,7,8,9.5,,1,2020-07-01T00:00:00.123456Z",
        '"1e3",2,3,4,5,6,7,8,null,,,2020-07-01 02:00:00+02:00,surplus',
        "0.5,2",
        "  ",
        ",,,,,,,,,,,",
    ],
    ("status", "status-1.csv"): ["id,status", "1,healthy", '2," damaged, badly"'],
    ("status", "status-2.csv"): ["status,checked,id", "null,2020-07-01,3"],
    ("power_outlook", "outlook.csv"): [
        "turbine_id,target_day,issued,expected_kw,remark",
        '1,2020-07-02,2020-07-01,12,"Böen, später"',
        "2,2020-07-02,2020-07-01T06:00:00Z,12.5,",
    ],
}


class _RowGenerator(random.Random):
    def turbine(self) -> int | None:
        return self.choice([HOT_TURBINE] * 4 + [None, -3, 1, 2, 3, 4, 5, 2**40])

    def time(self) -> datetime | None:
        """Return a timestamp, usually on a five-minute grid around July 1 so ties are common."""
        edge_cases = [
            None,
            at(days=-365),
            at(microseconds=-1),
            at(),
            at(days=2, hours=3),
            at(days=9),
        ]
        grid_ts = at(minutes=5 * self.randrange(-40, 40))
        return self.choice(edge_cases) if self.random() < 0.12 else grid_ts

    def arrival(self, ts: datetime | None) -> datetime:
        return (ts or at()) + timedelta(hours=self.choice([0, 0, 0, 1, 24, 25, 70]))

    def measure(self, value: float) -> float | None:
        edge_cases = [None, math.nan, math.inf, -math.inf, -0.0]
        return self.choice(edge_cases) if self.random() < 0.02 else value

    def reading(self) -> dict:
        ts = self.time()
        measures = {name: self.measure(round(self.gauss(0, 3), 1)) for name in MEASURES}
        return {
            "id": self.turbine(),
            "ts": ts,
            "landed_at": self.arrival(ts),
            **measures,
        }

    def sensor_reading(self) -> dict:
        rescued_data = self.choice([None] * 12 + ["", '{"x":1}'])
        return {**self.reading(), "torque": None, "rescued_data": rescued_data}

    def power_reading(self) -> dict:
        ts = self.time()
        bearings = [
            0,
            10.9,
            11.25,
            11.5,
            33,
            348.5,
            348.75,
            360,
            360.5,
            -999,
            self.uniform(0, 360),
        ]
        return {
            "turbine_id": self.turbine(),
            "ts": ts,
            "landed_at": self.arrival(ts),
            "power": self.measure(
                self.choice([0, 0, 0, -1.5, self.randrange(4000) / 4])
            ),
            "wind_speed": self.measure(self.randrange(-1, 12) / 4),
            "theoretical_power_curve": self.measure(self.choice([0, 250, 250, 800.5])),
            "wind_direction": self.measure(self.choice(bearings)),
        }

    def status(self) -> dict:
        hours = self.choice([-48, -1, 0, 2, 100])
        return {
            "id": self.choice([HOT_TURBINE, HOT_TURBINE, None, 1, 2, 3, 6, 99]),
            "status": self.choice(STATUSES),
            "file_name": f"status{hours}.parquet",
            "landed_at": at(hours=hours),
        }

    def forecast(self) -> dict:
        return {
            **self.reading(),
            "version_no": self.choice([1, 2, 2, 5]),
            "status": self.choice(STATUSES),
            "status_forecast": self.choice(["1.0"] * 5 + ["0.0"] * 3 + ["1", "", None]),
            "damage_score": self.measure(self.randrange(11) / 10),
        }

    def correction(self, change_id: int, readings: list[dict]) -> dict:
        target = self.choice(readings[:40]) if self.random() < 0.8 else self.reading()
        return {
            **self.reading(),
            "id": target["id"],
            "ts": target["ts"],
            "change_id": change_id,
            "change_kind": self.choice(
                ["upsert"] * 4 + ["delete"] * 3 + ["Upsert", None]
            ),
            "status": self.choice(STATUSES),
        }

    def run(self, run_number: int) -> dict:
        return {
            "run_id": f"run-{run_number}",
            "model_tag": self.choice(["turbine_gbt"] * 4 + ["TURBINE_GBT", None]),
            "run_status": self.choice(["FINISHED"] * 3 + ["FAILED"]),
            "started_at": at(hours=self.randrange(2)),
            "max_depth": self.choice([None, 3, 30]),
            "f1": self.choice([None, math.nan, math.inf, 0.5, 0.8, 0.9, 0.9]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def make_labelled_rows(n_rows: int, damaged_share: float = 0.35) -> list[dict]:
    """Generate training rows in which an3 and an5 are the only channels that predict damage."""
    generator, rows = _RowGenerator(n_rows), []
    for i in range(n_rows):
        is_damaged = generator.random() < damaged_share
        status = "damaged" if is_damaged else "healthy"
        channel_means = dict.fromkeys(CHANNELS, 0.0) | {
            "an3": 3.0 * is_damaged,
            "an5": -2.0 * is_damaged,
        }
        rows.append(
            {
                **generator.reading(),
                **{
                    name: generator.measure(generator.gauss(mean, 1))
                    for name, mean in channel_means.items()
                },
                "row_id": 3 * (n_rows - i),
                "status": (
                    status if generator.random() < 0.96 else generator.choice(STATUSES)
                ),
            }
        )
    return rows


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Return unordered rows for every source table, skewed so one turbine has a third of them."""
    generator = _RowGenerator(1)
    readings = [generator.sensor_reading() for _ in range(500)]
    versions = [
        ("turbine_health_gbt", 1, "Archived"),
        ("turbine_health_gbt", 5, "Production"),
    ]
    return {
        "sensor_readings": generator.with_repeats(readings),
        "power_readings": generator.with_repeats(
            [generator.power_reading() for _ in range(500)]
        ),
        "turbine_status": generator.with_repeats(
            [generator.status() for _ in range(20)]
        ),
        "status_forecasts": generator.with_repeats(
            [generator.forecast() for _ in range(400)]
        ),
        "reading_corrections": generator.with_repeats(
            [generator.correction(change_id, readings) for change_id in range(120)]
        ),
        "labelled_readings": make_labelled_rows(1200),
        "model_runs": [generator.run(run_number) for run_number in range(60)],
        "model_versions": [
            {
                "model_name": name,
                "version_no": version,
                "stage": stage,
                "created_at": at(),
            }
            for name, version, stage in [
                *versions,
                ("other", 2, "Production"),
                ("other", 9, "None"),
            ]
        ],
        "sensor_landing": [
            *landing_lines(SENSOR_PAYLOADS[:12], "z.json", days=-2),
            *landing_lines(SENSOR_PAYLOADS, "b.json", days=1),
            *landing_lines(reversed(SENSOR_PAYLOADS), "a.json", days=1),
        ],
        "power_landing": landing_lines(POWER_PAYLOADS * 2),
        "extract_lines": [
            {
                "extract_name": extract,
                "file_name": file_name,
                "line_no": line_no,
                "line_text": text,
            }
            for (extract, file_name), lines in EXTRACT_FILES.items()
            for line_no, text in enumerate(lines, start=1)
        ],
    }
