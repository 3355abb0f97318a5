"""Small input tables with many ties, duplicates and malformed values.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from xml.sax.saxutils import quoteattr

from legwork.schemas import PLACEHOLDER_COLUMNS, STOPS

START = datetime(2026, 3, 15, 20, tzinfo=UTC)
AIRPORTS = [
    "QXH",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "GGG",
    "Éé",
    "\U0001d400",
    "Ａ",
]
CARRIERS = ["AA", "BB", "CC", "DD", "E5"]
COUNTRIES = ["IT", "KE", "NA"]
EDGE_CASE_CODES = [None, "", " ", "aaa", "AAA ", "ZZZ"]
MISSING_VALUES = [None, "", "None", "nan", "NaT"]
EDGE_CASE_TEXTS = [
    *MISSING_VALUES,
    " ",
    "NA",
    "02",
    "1.10",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "back\\slash\\",
    '\\"',
    "#1",
    "l'é",
    " pad ",
]
EDGE_CASE_TEXTS += [
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "\n",
    "tab\tbed",
    "<&>",
    "a|b",
    "日本語",
    "\U0001f6eb",
    "﻿mark",
]
EDGE_CASE_NUMBERS = [
    *MISSING_VALUES,
    "1,5",
    "1e3",
    " 2",
    "2\n",
    "+2",
    ".5",
    "5.",
    "-0",
    "0",
    "-3.25",
    "2.0",
    "Infinity",
    "٣",
    "1234567890",
]
EDGE_CASE_TIMES = [
    *MISSING_VALUES,
    "TBA",
    "2026-03-16T10:00",
    "2026-02-30T10:00Z",
    "2026-03-16T24:00Z",
    "2026-03-16T10:00+18:01",
]
EDGE_CASE_TIMES += [
    "2026-03-16T10:00:60Z",
    " 2026-03-16T10:00Z",
    "2026-03-16T10:00Z\n",
    "2026-03-16T10:00:00.5Z",
    "2026-3-16T10:00Z",
]


class _TableGenerator(random.Random):
    def mostly(self, value, edge_cases, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def airport(self) -> str | None:
        return self.mostly(self.choice(["QXH", "QXH", *AIRPORTS]), EDGE_CASE_CODES)

    def moment(self, days: int = 6) -> datetime:
        """Return a random timestamp, usually on the hour so that ties and boundary values are common."""
        return START + timedelta(
            hours=self.randrange(24 * days),
            seconds=self.mostly(0, [-1, 1, 18, 1800], 0.3),
        )

    def zoned(self, timestamp: datetime) -> str | None:
        zone = timezone(
            timedelta(minutes=self.choice([0, 0, 60, -210, 345, 1080, -30]))
        )
        text = timestamp.astimezone(zone).isoformat(
            self.choice("T "),
            "seconds" if timestamp.second else self.choice(["minutes", "seconds"]),
        )
        return self.mostly(
            text.replace("+00:00", self.choice(["Z", "+00:00", "-00:00"])),
            EDGE_CASE_TIMES,
            0.05,
        )

    def coordinate(self, degrees: float) -> str | None:
        return self.mostly(f"{degrees:.4f}", [*EDGE_CASE_NUMBERS, "181", "-90.5"], 0.05)

    def legs(self) -> list[dict]:
        legs = []
        origin = self.airport()
        departure = self.moment()
        for _ in range(self.choice([1, 1, 2, 2, 3, 4])):
            arrival = departure + timedelta(
                hours=self.mostly(self.choice([1, 2, 5]), [0, -1, 30]),
                seconds=self.mostly(0, [18, 54]),
            )
            carrier = self.mostly(self.choice(CARRIERS), EDGE_CASE_CODES)
            destination = self.airport()
            legs.append(
                {
                    "origin": self.mostly(origin, [*EDGE_CASE_CODES, "BBB"]),
                    "destination": destination,
                    "flight_no": self.mostly(
                        f"{carrier}{self.randrange(2)}", [None, ""]
                    ),
                    "airline_code": carrier,
                    "aircraft": self.mostly(
                        self.choice(["Jet 1", "Jet 2"]), [None, ""], 0.2
                    ),
                    "width": self.mostly(self.choice("WNR"), [None, "", "w"], 0.2),
                    "departure_time": self.zoned(departure),
                    "arrival_time": self.zoned(arrival),
                }
            )
            origin = destination
            departure = self.mostly(
                arrival + timedelta(minutes=self.choice([0, 30, 60, 120, 1440])),
                [departure],
            )
        return self.mostly(legs, [legs[::-1]])

    def segments(self) -> list[dict]:
        leg_sequences = [self.legs() for _ in range(200)]
        rows = []
        for _ in range(400):
            itinerary = {
                "workbook_id": self.choice([1, 1, 2, 3, 9]),
                "flight_type": self.choice("JJJJFFHLCGI"),
                "query_type": self.choice(["ORIGIN", "DESTINATION"]),
                "batch_number": self.choice([1, 1, 2, 3, 4, 5]),
                "solution_id": self.randint(1, 12),
            }
            for leg in self.choice(leg_sequences):
                overrides = self.mostly(
                    {},
                    [
                        {"aircraft": "Jet 0"},
                        {"arrival_time": self.zoned(self.moment())},
                    ],
                    0.15,
                )
                rows.append(
                    {
                        "segment_id": len(rows) - 20,
                        **itinerary,
                        **leg,
                        **overrides,
                        "staged_at": self.moment(1),
                    }
                )
        rows += self.choices(rows, k=80)
        return self.sample(rows, len(rows))

    def airport_entry(self) -> dict:
        index = self.randrange(len(AIRPORTS))
        code = AIRPORTS[index]
        # Airports lie on both sides of the date line, and the first two have identical coordinates.
        location_index = max(index, 1)
        entry = {
            "code": code,
            "city": "NOWHERE" if code == "GGG" else code,
            "name": None if code == "FFF" else f"{code} Field",
            "latitude": f"{10 + location_index**2 / 47:.4f}",
            "longitude": f"{(358.6 + location_index * 0.37) % 360 - 180:.4f}",
        }
        edge_cases = [
            {"code": None},
            {"code": ""},
            {"city": None},
            {"city": "AAA"},
            {"name": None},
            {"name": "Old|Name"},
        ]
        return entry | self.mostly(
            {}, [*edge_cases, {"latitude": "91"}, {"longitude": None}]
        )

    def city_entry(self) -> dict:
        country = self.mostly(self.choice(COUNTRIES), [None, "XX", "it"], 0.15)
        return {
            "code": self.mostly(self.choice(AIRPORTS), [None, ""]),
            "country": country,
            "name": self.choice(EDGE_CASE_TEXTS),
        }

    def carrier_entry(self) -> dict:
        code = self.choice(CARRIERS)
        entry = {"code": code, "name": f"Air {code}", "short_name": code}
        return entry | self.mostly(
            {},
            [{"code": None}, {"name": None}, {"name": ""}, {"short_name": None}],
            0.04,
        )

    def element(self, tag: str, content: str = "", **attributes: str | None) -> str:
        sampled_attrs = {
            name: value
            for name, value in attributes.items()
            if value is not None and self.random() > 0.01
        }
        return f"<{tag}{''.join(f' {name}={quoteattr(value)}' for name, value in sampled_attrs.items())}>{content}</{tag}>"

    def solution(self) -> str:
        parts = []
        for leg in self.legs():
            flight_xml = self.element(
                "flight",
                carrier=leg["airline_code"],
                number=self.mostly("007", [None, ""]),
            )
            aircraft_xml = self.element(
                "aircraft",
                code="J",
                name=leg["aircraft"],
                width=leg["width"],
                city="stray",
            )
            times = {"departure": leg["departure_time"], "arrival": leg["arrival_time"]}
            leg_xml = self.element(
                "leg",
                aircraft_xml * self.mostly(1, [0, 2]),
                origin=leg["origin"],
                destination=leg["destination"],
                **times,
            )
            parts += [
                self.mostly(flight_xml, [""]),
                leg_xml,
                self.mostly(
                    "", ["<!-- <leg/> -->", "<![CDATA[<solution/>]]>", "<legroom/>"]
                ),
            ]
        return self.element("solution", "".join(parts))

    def body(self) -> str | None:
        carrier = self.carrier_entry()
        lookup_entries = self.element(
            "carrier",
            code=carrier["code"],
            name=carrier["name"],
            shortName=carrier["short_name"],
        )
        lookup_entries += "".join(
            self.element("city", **self.city_entry())
            + self.element("airport", **self.airport_entry())
            for _ in "12"
        )
        solutions = "".join(self.solution() for _ in range(self.randrange(5)))
        leading_solution = self.mostly("", [self.solution()], 0.3)
        trailing_aircraft = self.mostly("", ["<aircraft name='Spare' width='N'/>"], 0.3)
        body = f"<r><data>{lookup_entries}</data>{leading_solution}<itineraryFullDetail>{solutions}</itineraryFullDetail>{trailing_aircraft}</r>"
        return self.mostly(
            body,
            [
                None,
                "",
                "timeout",
                "<error/>",
                body[:-2],
                body + "<r/>",
                "<r>&nbsp;</r>",
                f"<r>{solutions}</r>",
            ],
            0.15,
        )

    def document(self) -> dict:
        name = f"results{self.choice(['ORIGIN', 'DESTINATION'])}-{self.choice('JJFH')}-batch{self.choice('1112')}.xml"
        edge_case_names = [
            name + ".tmp",
            name + "\n",
            name.lower(),
            name.replace("batch", "batch0"),
            "resultsORIGIN-I-batch1.xml",
        ]
        return {
            "workbook_id": self.randint(1, 8),
            "file_name": self.mostly(name, edge_case_names),
            "fetched_at": START + timedelta(hours=self.randrange(3)),
            "body": self.body(),
        }

    def parameters(self) -> list[dict]:
        rows = []
        scalar_defaults = {
            "minConnectionTime": "60",
            "maxStopCount": "1",
            "daysAfter": "02",
            "summarizer": "all",
        }
        for workbook_id in range(1, 11):
            for name, default in scalar_defaults.items():
                for _ in range(self.mostly(1, [0, 2], 0.07)):
                    value = self.mostly(default, EDGE_CASE_TEXTS, 0.3)
                    rows.append(
                        {
                            "workbook_id": workbook_id,
                            "element_name": name,
                            "param_value": value,
                        }
                    )
            for _ in range(self.randrange(9)):
                element = self.choice(
                    ["search", "searchControl", "search", "Search", None]
                )
                attribute = self.choice(["key", "Key", "max-size", None])
                rows.append(
                    {
                        "workbook_id": workbook_id,
                        "element_name": element,
                        "attribute_name": attribute,
                        "param_value": self.choice(EDGE_CASE_TEXTS),
                    }
                )
        return [
            *rows,
            {
                "element_name": "maxStopCount",
                "attribute_name": "unit",
                "param_value": "0",
            },
        ]

    def offer(self) -> dict:
        leg_count = self.choice([1, 1, 2, 2, 3, 4, 9])
        departure = self.moment(2)
        hours = self.mostly(self.randint(3, 9), [0, -2, 90, 400], 0.1)
        row = {
            "flight_type": self.choice("JJJJFE"),
            "flights": "|".join(
                f"{self.choice(CARRIERS)}{self.randrange(2)}" for _ in range(leg_count)
            ),
            "num_stops": self.mostly(
                str(leg_count), [*EDGE_CASE_NUMBERS, "007", "999999999"]
            ),
            "departure_dt": self.zoned(departure),
            "arrival_dt": self.zoned(departure + timedelta(hours=hours)),
            "origin_country": self.mostly(
                "Italy", ["ITALY", "Italy ", "Côte d'Ivoire"], 0.2
            ),
            "destination_country": self.mostly("Kenya", ["Namibia", "kenya"], 0.3),
            "duration_dt": self.mostly(f"{hours * 3600}.0", EDGE_CASE_NUMBERS),
            "duration": self.mostly(
                f"{hours}.0{self.choice('00012')}", EDGE_CASE_NUMBERS
            ),
            **dict.fromkeys(PLACEHOLDER_COLUMNS, self.choice([None, "None"])),
        }
        for name in ("airline_codes", "airline_names", "aircrafts", "widths"):
            row[name] = "|".join(
                self.mostly(self.choice(CARRIERS), ["", "None", " AA"])
                for _ in range(self.mostly(leg_count, [2], 0.03))
            )
        for stop in STOPS:
            location_index = self.randrange(3)
            row[f"{stop}_iata"], row[f"{stop}_airport_name"] = AIRPORTS[
                location_index
            ], self.choice(EDGE_CASE_TEXTS)
            row[f"{stop}_iso_country_code"] = COUNTRIES[location_index]
            row[f"{stop}_latitude"] = self.coordinate(31 * location_index - 20)
            row[f"{stop}_longitude"] = self.coordinate(170 - 160 * location_index)
        return row

    def lake(self) -> list[dict]:
        offers = [self.offer() for _ in range(250)]
        runs = [
            {
                "workbook_id": self.randint(1, 4),
                "updated": f"2026-03-{self.randint(1, 12):02d} {self.choice(['00:00:00', '23:59:59'])}",
            }
            for _ in range(25)
        ]
        rows = []
        for row_id in self.sample(range(-500, 5000), 900):
            offer = self.choice(self.mostly(offers, [offers[:6]], 0.4))
            missing_fields = {
                name: self.choice(MISSING_VALUES)
                for name in offer
                if self.random() < 0.02
            }
            arrival_override = self.mostly(
                {}, [{"arrival_dt": self.zoned(self.moment(3))}], 0.15
            )
            rows.append(
                {
                    "row_id": self.mostly(row_id, [2**62 + row_id]),
                    **offer,
                    **arrival_override,
                    **missing_fields,
                    **self.choice(runs),
                }
            )
        return [
            *rows,
            {"row_id": 6000, "workbook_id": 1, "updated": "2026-03-06 12:00:00"},
        ]

    def calls(self) -> list[dict]:
        filters = [
            ("origin", "Italy"),
            ("origin", "Côte d'Ivoire"),
            ("origin", ""),
            ("origin_country", "ITALY"),
        ]
        filters += [
            ("destination", "Kenya"),
            ("destination", "x' OR '1'='1"),
            ("destination", "Namibia"),
            ("Origin Country", "Italy"),
        ]
        filters += [
            ("Flight Type", "J"),
            ("airline_name(s)", "AA"),
            ("Freighter Capacity % Change", "None"),
            ("via_iata", ""),
        ]
        filters += [("page", page) for page in ("1", "2", "03", "7", "999999999")]
        invalid_filters = [
            ("page", "0"),
            ("page", "-1"),
            ("page", " 1"),
            ("page", 2),
            ("Page", "1"),
            ("Origin", "Italy"),
            ("row_id", "1"),
        ]
        invalid_filters += [
            ("origin", None),
            ("origin", 5),
            ("destination", ["Kenya"]),
            ("", ""),
        ]
        rows = []
        for call_id in range(300):
            payload = dict(
                self.mostly(self.choice(filters), invalid_filters)
                for _ in range(self.randrange(5))
            )
            params = self.mostly(
                json.dumps(payload),
                [
                    None,
                    "",
                    "[]",
                    "null",
                    '"origin"',
                    '{"origin": "Italy"',
                    "{'page': '1'}",
                ],
            )
            rows.append(
                {"call_id": call_id, "called_at": self.moment(3), "params": params}
            )
        return rows + self.choices(rows, k=30)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _TableGenerator(seed)
    marks = ["X", "X", "X", "X", None, None, None, "x", "X ", ""]
    countries = [
        ("IT", "Italy"),
        ("KE", "Kenya"),
        ("KE", "Kenia"),
        ("NA", None),
        (None, "Nowhere"),
        ("", "Blank"),
    ]
    return {
        "role_sheet": [
            {
                "workbook_id": generator.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 11]),
                "iata_code": generator.mostly(generator.airport(), EDGE_CASE_TEXTS),
                "origin_mark": generator.choice(marks),
                "destination_mark": generator.choice(marks),
            }
            for _ in range(260)
        ],
        "type_sheet": [
            {
                "workbook_id": generator.randint(3, 12),
                "code": generator.choice([*"JJFHINjY", None, "", "J "]),
                "selected": generator.choice(marks),
            }
            for _ in range(70)
        ],
        "parameter_sheet": generator.parameters(),
        "country_sheet": [
            {"code": code, "name": name}
            for code, name in [*countries, *[("??", text) for text in EDGE_CASE_TEXTS]]
        ],
        "result_documents": [generator.document() for _ in range(150)],
        "staged_segments": generator.segments(),
        "airport_entries": [generator.airport_entry() for _ in range(120)],
        "city_entries": [generator.city_entry() for _ in range(80)],
        "carrier_entries": [generator.carrier_entry() for _ in range(60)],
        "lake_itineraries": generator.lake(),
        "search_calls": generator.calls(),
    }
