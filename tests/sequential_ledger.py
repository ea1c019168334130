"""Pure-Python reference ledger that processes each extraction, code and cell sequentially."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from tests.billing import SETTINGS

CLASS_BY_BILL_TYPE = {1: "PERIODIC", 3: "PERIODIC", 4: "TERMINATION", 7: "TERMINATION"}


class RevenueCodeError(Exception):
    pass


def share(part, whole, amount):
    cents = float(part) / float(whole) * amount / 1000 * 100
    floored_amount = math.floor(cents) * 10.0
    return int(
        (
            math.ceil(cents) / 100
            if cents * 10 - floored_amount > 4
            else floored_amount / 1000
        )
        * 1000
    )


def exact_share(part, whole, amount):
    return 10 * math.ceil(Fraction(part * amount, whole) / 10 - Fraction(2, 5))


def build_books(tables, adjustment_pair, share=share):
    """Return ``{(company, bill class, VAT date): Book}`` for the pending invoices."""
    code_names = dict(tables["revenuecode"])
    region_by_account = dict(tables["accountattributes"])
    class_counts = defaultdict(Counter)
    bill_lines = defaultdict(list)
    for account, bill, bill_type, _ in tables["billsummary"]:
        if bill_type in CLASS_BY_BILL_TYPE:
            class_counts[account, bill][CLASS_BY_BILL_TYPE[bill_type]] += 1
    for account, bill, code_text, feed, amount, *_ in tables["billdetails"]:
        if (
            feed == -1
            and re.fullmatch(" *[0-9]{1,18} *", code_text or "")
            and int(code_text) in code_names
        ):
            bill_lines[account, bill].append((int(code_text), amount or 0))
    invoices = [
        (account, bill, company, vat_date)
        for account, bill, issuer, vat_date, group, document_type, _ in tables[
            "inv_summary"
        ]
        for company, name in tables["invoicingcompany"]
        if (issuer, group, document_type) == (name, 0, "IN") and vat_date
    ]
    books = {}
    for account, bill, company, vat_date in invoices:
        for bill_class, summary_count in class_counts[account, bill].items():
            for code, amount in bill_lines[account, bill]:
                key = (company, bill_class, vat_date)
                book = books.setdefault(
                    key, Book(tables, company, adjustment_pair, share)
                )
                book.amounts[code] += amount * summary_count
                if account in region_by_account:
                    book.by_region[code][region_by_account[account]] += amount
    for book in books.values():
        book.close()
    return books


class Book:
    def __init__(self, tables, company, adjustment_pair, share):
        self.company = company
        self.pair = adjustment_pair
        self.share = share
        self.names = dict(tables["revenuecode"])
        self.variables = tables["config_variables"]
        self.criteria = [row[1:] for row in tables["rev_criteria"] if row[0] == company]
        self.regions = [
            row[1:] for row in tables["company_regions"] if row[0] == company and row[1]
        ]
        self.region_map = [
            (code, sales_region)
            for code, company_id, sales_region in tables["region_map"]
            if company_id == company and sales_region
        ]
        self.rules = [
            row[:2] for row in tables["discount_rules"] if row[2] == company and row[1]
        ]
        self.amounts = defaultdict(int)
        self.by_region = defaultdict(lambda: defaultdict(int))
        self.policies = {}
        self.cells = {}
        self.failures = set()
        self.outcome = None

    def close(self):
        self.policies = {code: self.policy(code) for code in self.amounts}
        self.failures = {
            (code, reason) for code in self.amounts for reason in self.violations(code)
        }
        if self.failures:
            return
        for code in sorted(self.amounts, key=self.turn):
            try:
                self.book(code, *self.policies[code][:2])
            except RevenueCodeError as error:
                self.failures.add((code, str(error)))
        if not self.failures:
            self.reconcile()

    def turn(self, code):
        criteria, code_type, _ = self.policies[code]
        return {"RE": 0, "DS": 1, "DG": 2}.get(code_type, 3), criteria or 0, code

    def policy(self, code):
        candidates = [
            (criteria, code_type, flag)
            for policy_code, flag, criteria, code_type in self.criteria
            if policy_code == code
        ]
        return min(
            candidates,
            key=lambda policy: [(v is None, v) for v in policy],
            default=None,
        )

    def charges(self, code):
        return [charge for discount, charge in self.rules if discount == code]

    def variable(self, name):
        run_date = SETTINGS.run_date
        active_versions = [
            (-valid_from.toordinal(), value)
            for _, variable_name, value, _, valid_from, valid_to in self.variables
            if variable_name == name and value is not None
            if valid_from and valid_from <= run_date <= (valid_to or run_date)
        ]
        return min(active_versions)[1] if active_versions else None

    def region(self, name):
        value = self.variable(name)
        return None if value is None else "-" * (value < 0) + str(abs(value)).zfill(2)

    def violations(self, code):
        if self.policies[code] is None:
            yield "12"
            return
        criteria, code_type, flag = self.policies[code]
        regions = [
            region
            for region, region_criteria, _ in self.regions
            if region_criteria is None
        ]
        name = self.names[code]
        if flag == "Y" or (criteria, code_type) == (1, "RE"):
            if not (len(name) == 12 and name[:2] == "ET" and name[-2:] in regions):
                yield "NAME"
        if (criteria, code_type) == (3, "DS") and len(self.charges(code)) > 1:
            yield "RULES"

    def book(self, code, criteria, code_type):
        if code_type == "RE" and (criteria or 0) > 0 and criteria != 5:
            for region, amount in self.spread(code, criteria).items():
                self.cells[code, region] = [amount] * 3
        elif (criteria, code_type) == (3, "DS"):
            self.offset(code)
        elif criteria == 5 and code_type in ("DS", "DG"):
            self.prorate(code, column=1 if code_type == "DS" else 2)
        else:
            raise RevenueCodeError("ROUTE")

    def spread(self, code, criteria):
        if criteria == 2:
            return self.by_ratio(self.amounts[code])
        if criteria == 3:
            return self.by_sales_region(code, "17", "18")
        configured_regions = [
            region for region, *policy in self.regions if policy == [criteria, "RE"]
        ]
        region = {1: self.names[code][-2:], 4: "00"}.get(
            criteria, min(configured_regions, default="0")
        )
        return {region: self.amounts[code]}

    def by_ratio(self, amount):
        weights = defaultdict(int)
        for code, policy in self.policies.items():
            if policy[2] == "Y":
                weights[self.names[code][-2:]] += self.amounts[code]
        if not weights:
            region = self.region(f"CO{2 if self.company == 2 else 3}_DEFAULTREGION")
            if region is None:
                raise RevenueCodeError("15")
            return {region: amount}
        total_weight = sum(weights.values())
        if total_weight == 0:
            raise RevenueCodeError("16")
        return {
            region: self.share(weight, total_weight, amount)
            for region, weight in weights.items()
        }

    def by_sales_region(self, code, no_region_error, unmapped_region_error):
        totals = defaultdict(int)
        for region, amount in self.by_region[code].items():
            sales_regions = [
                sales_region
                for region_code, sales_region in self.region_map
                if region_code == region
            ]
            if not sales_regions:
                raise RevenueCodeError(unmapped_region_error)
            totals[min(sales_regions)] += amount
        if not totals:
            raise RevenueCodeError(no_region_error)
        return totals

    def offset(self, code):
        totals = self.by_sales_region(code, "19", "20")
        if not self.charges(code):
            raise RevenueCodeError("21")
        for region, amount in totals.items():
            if cell := self.cells.get((self.charges(code)[0], region)):
                cell[1] = cell[2] = cell[1] + amount

    def prorate(self, code, column):
        cells = dict(self.cells)
        amount = self.amounts[code]
        is_adjustment = code == self.pair[0]
        if is_adjustment and all(charge != self.pair[1] for charge, _ in cells):
            cells[self.pair[1], "01"] = [0, 0, 0]
        target_cells = [
            cell for (charge, _), cell in cells.items() if charge in self.charges(code)
        ]
        if not target_cells:
            raise RevenueCodeError("23")
        allocation_base = sum(
            cell[column] for cell in target_cells if cell[1] > 0 and cell[2] > 0
        )
        eligible_cells = [
            cell
            for cell in target_cells
            if is_adjustment or column == 2 or cell[1] >= 0
        ]
        if eligible_cells and allocation_base == 0 and not is_adjustment:
            raise RevenueCodeError("16")
        for cell in eligible_cells:
            allocation = (
                amount
                if is_adjustment
                else self.share(cell[column], allocation_base, amount)
            )
            cell[column] = cell[2] = cell[column] + allocation
        self.cells = cells

    def reconcile(self):
        difference = sum(self.amounts.values()) - sum(
            cell[2] for cell in self.cells.values()
        )
        prefix = (
            f"CO{self.company}_INV_DEFAULT" if self.company in (2, 3, 4) else "none"
        )
        balancing_key = (
            self.variable(f"{prefix} REVCODE"),
            self.region(f"{prefix} REGION"),
        )
        if difference == 0:
            self.outcome = "BALANCED"
        elif None in balancing_key:
            self.outcome = "24" if balancing_key[0] is None else "25"
            self.failures.add((None, self.outcome))
        elif balancing_key in self.cells:
            self.outcome = "PLUGGED"
            self.cells[balancing_key] = [
                amount + difference for amount in self.cells[balancing_key]
            ]
        else:
            self.outcome = "LOST"
