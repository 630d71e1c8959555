"""Synthetic edge-case rows for every input table, including intentionally malformed data."""

import json
import math

from tests.builders import (
    HEADER,
    make_request_log,
    make_claim,
    make_delivery,
    make_csv_line,
    make_claim_lines,
    add_sequential_ids,
    make_request,
    make_revision,
)

FIRST_ID = 10**9

# Ten rows whose expected report values are calculated by hand in the tests.
EXAMPLE_CLAIMS = [
    make_claim(
        "1001",
        "Alpha",
        200,
        1000,
        " ca ",
        brand="Brandex",
        tot_benes=40,
        ge65_tot_clms=50,
    ),
    make_claim("1002", "Alpha", 100, 2000, brand="Brandex", ge65_sprsn_flag="*"),
    make_claim("1002", "Beta", 8, 1, tot_benes=0, ge65_sprsn_flag="#", ge65_tot_clms=2),
    make_claim("1002", " Beta ", 4, 30, brand="Other", tot_benes=5),
    make_claim(None, "Alpha", 100, 600, "NY", "Oncology", "Brandex", tot_benes=10),
    make_claim("1003", "Gamma", 10, 50, "NY", "Oncology", "  "),
    make_claim("1003", "Omega", 2, 200000, "NY", "Oncology", "Costly"),
    make_claim("1004", "Omega", 2, 200002, None, "Oncology"),
    make_claim("1005", "Alpha", 0, 10, "TX", None, "Brandex"),
    make_claim("1005", "Beta", 5, None, "TX", None),
]

_STATES = ["", "a/b", "é", "EX\t", "01", "o'${env:HOME}", "x=%41", "ex\xa0"]
_NUMBERS = ["1d", "1e999", "Infinity", "+.5", "5.", " ", "0x1p3"]

_CLAIMS = [
    *EXAMPLE_CLAIMS,
    {},
    *(make_claim(f"state{i}", state=state) for i, state in enumerate(_STATES)),
    *(
        make_claim(f"brand{i}", brand=brand)
        for i, brand in enumerate(["", "\t", "\xa0", "\u3000 ", " x "])
    ),
    *(
        make_claim("2001", drug)
        for drug in [None, None, "", " ", "alpha", "Alpha\t", "\U0001d504", "\uff21"]
    ),
    make_claim(
        "", specialty="  ", prscrbr_city="  wINSTON-salem  o'éclair ", state="EX"
    ),
    make_claim("2002", claims=math.nan),
    make_claim(
        "2002",
        cost=math.nan,
        tot_benes=math.nan,
        ge65_sprsn_flag="#",
        ge65_tot_clms=math.nan,
    ),
    make_claim("2003", None, cost=None, state="ZERO"),
    make_claim("2004", "Refund", cost=-40.5, state="MINUS", specialty="Refunds"),
    make_claim("2005", "Reversed", -2, -400000, brand="Costly"),
    make_claim(
        "2006",
        ' Two\nlines, "quoted" \\ ',
        1,
        100000.01,
        brand="",
        specialty=" #padded ",
    ),
    *(
        make_claim("2007", "Tie", 200, 201, brand=brand, tot_benes=8)
        for brand in ["A", None, "", "A ", "B"]
    ),
]

_LINES = [
    make_csv_line(npi="007", cost="1.5e2", claims=" 3 "),
    make_csv_line(npi="007", cost=9),
    HEADER,
    "",
    "   ",
    "\t",
    " \x01 ",
    make_csv_line(npi="15", drug='"Two\nlines"'),
    ",",
    "#9," + make_csv_line()[2:],
    make_csv_line(npi='""', drug='"x"'),
    make_csv_line(
        npi="10",
        drug='"Comma, ""quoted"""',
        brand='"NA"',
        cost='"12"',
        prscrbr_city='""""',
    ),
    make_csv_line(
        npi="11", drug="back\\slash\\", specialty='"ends in \\"', brand=" NA"
    ),
    *(make_csv_line(npi=f"number{i}", cost=text) for i, text in enumerate(_NUMBERS)),
    make_csv_line(npi="12") + "," * 30,
    "13,short",
    "13,short",
    make_csv_line(npi="14", claims=1, cost=250000, brand="Costly"),
]

_BODIES = [
    json.dumps(make_request()) + " trailing",
    json.dumps(make_request()) + "]",
    json.dumps(make_request()) + ", 1",
    json.dumps(make_request()).replace('"', "'"),
    f"\n {json.dumps(make_request(), indent=1)} \n",
    json.dumps(json.dumps(make_request())),
    "null",
    {},
    make_request(
        state="\u3000 ny\xa0\t",
        specialty="",
        drug_type="GENERIC",
        total_claims="1e0",
        drug_name=" é ",
    ),
    make_request(state="unknown", total_claims=1.5e300, total_beneficiaries=10**25),
    make_request(
        state=True,
        specialty={},
        drug_type=None,
        total_claims=True,
        total_beneficiaries=[1],
        drug_name=1.5,
    ),
    make_request(total_claims=0.999, total_beneficiaries=-0.001),
    make_request(total_claims="1e999", total_beneficiaries="1d"),
]

_BATCHES = [
    {"requests": []},
    {"requests": [make_request()] * 100},
    {"requests": [make_request()] * 101},
    {"requests": [make_request()] * 101 + [{}]},
    {
        "requests": [
            None,
            make_request(),
            [make_request()],
            json.dumps(make_request()),
            make_request(total_claims=0),
        ]
    },
    {"requests": json.dumps([make_request()])},
    {"Requests": [make_request()]},
    json.dumps({"requests": [make_request()]}) + "}",
]

EDGE_CASE_ROWS = {
    "raw_claims": add_sequential_ids(_CLAIMS, start=FIRST_ID),
    "claim_files": [
        make_delivery(1, 2016),
        make_delivery(2, 2017),
        make_delivery(
            3,
            2017,
            header='tot_drug_cst,"GNRC_NAME",,gnrc_name,' + "x," * 6 + "TOT_CLMS",
        ),
    ],
    "claim_lines": make_claim_lines(
        {2: _LINES[1:], 3: _LINES[:-2], 4: ["a line of no delivery"]}, FIRST_ID
    ),
    "claim_revisions": [
        make_revision(FIRST_ID, 5, npi="state1", state="o'"),
        make_revision(FIRST_ID + 1, 5, npi="state1", state=None, cost=None),
        make_revision(FIRST_ID + 2, 4, npi="state1", state="late"),
        make_revision(FIRST_ID + 3, 9, npi="state1", claims=math.nan),
        make_revision(FIRST_ID + 4, 1, npi="2001", drug=None, cost=7),
        make_revision(FIRST_ID + 5, 1, npi="new", state="new"),
        make_revision(FIRST_ID + 6, 1, npi="state5"),
    ],
    "cost_requests": make_request_log("request_id", _BODIES, FIRST_ID) * 2,
    "cost_request_batches": make_request_log("batch_id", _BATCHES, FIRST_ID) * 2,
}
