"""Generate random billing tables with many edge cases. Invalid codes and names are intentional."""

import random
from datetime import timedelta

from tests.billing import Billing, day, make_timestamp

_REGULAR_CODES = {
    10: 1,
    11: 1,
    12: 1,
    20: 2,
    21: 2,
    30: 3,
    31: 3,
    40: 4,
    60: 6,
    70: 7,
    91: 4,
}
_DISCOUNT_CODES = {
    **{code: (3, "DS") for code in (80, 81)},
    **{code: (5, "DS") for code in (83, 86, 90, 95)},
    **{code: (5, "DG") for code in (82, 87, 88)},
}
_INVALID_CODES = {
    100: ("ET10", "Y", 4, "RE"),
    101: ("etproducta01", "N", 1, "RE"),
    102: ("ETPRODUCT📶77", "N", 1, "RE"),
    103: ("E", "Y", 3, "DS"),
    104: ("Lower case", "y", 4, "re"),
    105: ("No values", None, None, None),
    106: ("Senseless", "N", 5, "RE"),
}
_EDGE_CASE_CODE_STRINGS = [
    None,
    "",
    "  ",
    "x1",
    "١٠",
    "10\n",
    "\t10",
    "+10",
    "1" * 19,
    "999",
    "107",
]
_COMPANIES = {2: "Alpha", 3: "Béta", 4: "Gamma", 5: "Delta", 6: "Delta"}


def generate_random_billing(seed: int, accounts: int = 120) -> Billing:
    rng = random.Random(seed)
    billing = Billing()
    _add_configuration(billing, rng)
    _add_register(billing, rng)
    for account_index in range(accounts):
        _add_account(billing, rng, f"{account_index:0{rng.choice([3, 4])}d}")
    for rows in billing.rows.values():
        rng.shuffle(rows)
    return billing


def _sample_default_or_edge_case(rng, default, edge_cases, edge_case_rate=0.08):
    return rng.choice(edge_cases) if rng.random() < edge_case_rate else default


def _add_configuration(billing, rng):
    billing.add("invoicingcompany", *_COMPANIES.items())
    billing.add("revenuecode", (107, "No policy"), (108, "Never billed"))
    billing.add(
        "revenuecode",
        *((code, f"ETPRODUCT{code % 7}0{1 + code % 2}") for code in _REGULAR_CODES),
    )
    billing.add(
        "revenuecode", *((code, f"Discount {code}") for code in _DISCOUNT_CODES)
    )
    billing.add(
        "revenuecode", *((code, values[0]) for code, values in _INVALID_CODES.items())
    )
    for company in _COMPANIES:
        policies = [
            (code, "Y" if code in (10, 11) else "N", criteria, "RE")
            for code, criteria in _REGULAR_CODES.items()
        ]
        policies += [(code, None, *policy) for code, policy in _DISCOUNT_CODES.items()]
        policies += [(code, *values[1:]) for code, values in _INVALID_CODES.items()]
        policies += [(555, "N", 4, "RE"), rng.choice(policies)]
        policies += [(rng.choice([20, 40]), "Y", 3, "RE")]
        billing.add("rev_criteria", *((company, *policy) for policy in policies))

        rules = [
            (80, 30),
            (81, rng.choice([None, 30, 31, 10])),
            (103, 30),
            (103, 30),
            (700, 700),
        ]
        for code, (criteria, _) in _DISCOUNT_CODES.items():
            if criteria == 5:
                rules += [
                    (code, charge)
                    for charge in rng.choices([*_REGULAR_CODES, 91, None, 555], k=7)
                ]
        billing.add("discount_rules", *((*rule, company) for rule in rules))

        regions = [
            ("01", None, None),
            ("02", None, "RE"),
            (None, None, None),
            (None, 7, "RE"),
        ]
        regions += [("7|\n7", 6, "RE"), ("88", 6, "RE"), ("11", 6, "DS")]
        billing.add("company_regions", *((company, *region) for region in regions))
        region_mappings = [
            ("a", "01"),
            ("a", "01"),
            ("b", "02"),
            ("b", None),
            ("c", "02"),
            ("c", "01"),
        ]
        region_mappings += [("d", None)]
        billing.add(
            "region_map",
            *((code, company, sales_region) for code, sales_region in region_mappings),
        )

    billing.variable(
        "DISC_ADJ_REVENUE", text=" +90x, 091,5", since=day(2), until=day(3)
    )
    billing.variable("DISC_ADJ_REVENUE", text="83,40", since=None)
    billing.variable("CO2_DEFAULTREGION", -5).variable(
        "CO2_DEFAULTREGION", None, since=day(9)
    )
    billing.variable("CO3_DEFAULTREGION", 100, until=day(200))
    billing.variable("CO2_INV_DEFAULT REVCODE", 10).variable(
        "CO2_INV_DEFAULT REGION", 1
    )
    billing.variable("CO3_INV_DEFAULT REVCODE", 40)
    billing.variable("CO3_INV_DEFAULT REGION", 7, since=None)
    billing.variable("CO4_INV_DEFAULT REVCODE", 91).variable(
        "CO4_INV_DEFAULT REGION", 0
    )
    billing.variable("CO4_INV_DEFAULT REGION", 1, since=day(100))
    billing.variable("CO4_INV_DEFAULT REGION", 2, since=day(100))
    billing.variable("CO5_INV_DEFAULT REVCODE", 10)


def _random_vat_day(rng):
    base_day = rng.choice([-5, 31, 32, 60, 150, 151, 182, 183, 274, 275, 340, 366])
    return base_day + 3 * rng.randrange(3)


def _add_register(billing, rng):
    names = [f"2{3 + n % 2}-{n * 7:07d}" for n in range(30)]
    names += ["99-12", "٢٤-0009999", "77-9999999\n"]
    for name in names:
        status = rng.choice(["SUCCESS", "SUCCESS", "FAILED", "INVALID", "PENDING"])
        processed_date = _sample_default_or_edge_case(
            rng, None if status == "PENDING" else day(1), [None]
        )
        company = rng.choice([2, 2, 3, 77])
        vat_date = _sample_default_or_edge_case(rng, day(_random_vat_day(rng)), [None])
        row = (
            name,
            rng.choice([5, 6]),
            company,
            processed_date,
            vat_date,
            "PERIODIC",
            status,
        )
        billing.add("audit_rev_ext", row)


def _add_account(billing, rng, account):
    if rng.random() < 0.9:
        region = _sample_default_or_edge_case(
            rng, rng.choice("abc"), [None, "", "A", "d"]
        )
        billing.add("accountattributes", (account, region))
    company = rng.choice(list(_COMPANIES.values())[:4])
    for bill in rng.sample(range(-2, 14), 7):
        vat_day = _random_vat_day(rng)
        issued_at = make_timestamp(vat_day, minutes=rng.choice([0, 30, 60, 91, 1439]))
        for _ in range(_sample_default_or_edge_case(rng, 1, [0, 2, 3], 0.15)):
            bill_type = _sample_default_or_edge_case(
                rng, rng.choice([1, 1, 1, 3, 4, 7]), [2, None]
            )
            billing.add("billsummary", (account, bill, bill_type, issued_at))
        for _ in range(_sample_default_or_edge_case(rng, 1, [0, 2, 3], 0.15)):
            invoice = (
                account,
                _sample_default_or_edge_case(rng, bill, [None], 0.02),
                _sample_default_or_edge_case(
                    rng, company, [None, "alpha", "Alpha ", "Béta"], 0.04
                ),
                _sample_default_or_edge_case(
                    rng, day(vat_day), [None, day(vat_day + 3)]
                ),
                _sample_default_or_edge_case(rng, 0, [None, -1, 5, 6, 6], 0.25),
                _sample_default_or_edge_case(rng, "IN", [None, "CN", "in", "IN "]),
                issued_at + timedelta(hours=rng.choice([-1, 0, 0, 5, 24, 25, 900])),
            )
            billing.add("inv_summary", invoice)
        for _ in range(_sample_default_or_edge_case(rng, rng.randrange(1, 10), [0])):
            line = (account, bill, *_random_bill_line(rng), issued_at)
            billing.add(
                "billdetails", *[line] * _sample_default_or_edge_case(rng, 1, [2])
            )


def _random_bill_line(rng):
    valid_code = _sample_default_or_edge_case(
        rng, rng.choice(list(_REGULAR_CODES)), list(_DISCOUNT_CODES), 0.25
    )
    code = _sample_default_or_edge_case(rng, valid_code, list(_INVALID_CODES), 0.02)
    code_text = _sample_default_or_edge_case(
        rng,
        rng.choice([f"{code}", f"00{code}", f" {code}  "]),
        _EDGE_CASE_CODE_STRINGS,
        0.05,
    )
    base_amount = rng.randrange(1000, 90_000) * (-1 if code in _DISCOUNT_CODES else 1)
    amount = _sample_default_or_edge_case(
        rng, base_amount, [0, 0, None, -base_amount, base_amount * 10**5], 0.2
    )
    note = rng.choice([None, "", " a, b ", 'say "\\"', "line\r\nbreak\r", "📶"])
    return code_text, _sample_default_or_edge_case(rng, -1, [0, None]), amount, note
