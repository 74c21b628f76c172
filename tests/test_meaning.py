"""Numbers read as they were meant, and the listings that this and other repairs save."""

import pytest
from lotwash.jobs import landed

# Cells made up for the test, after the ways in which feeds write them.
YEARS = {"2015": 2015, " MY2015": 2015, "２０１５": 2015, "٢٠١٥ model": 2015, "15": 2015, "'15": 2015, "’99": 1999, "26": 2026, "27": 1927, "１５": 2015,
         "00": 2000, "5": None, "15.0": None, "'15 model": None, "nineteen ninety-five": 1995, "Nineteen Ninety Five": 1995, "two thousand": 2000,
         "two thousand and five": 2005, "two thousand five": 2005, "twenty ten": 2010, "Twenty Twenty-One": 2021, "twenty oh five": 2005, "nineteen hundred": 1900,
         "twenty": None, "twenty five": None, "nineteen": None, "two thousand and": 2000, "unknown": None, "": None, None: None}
PRICES = {"45k": 45000, " 45.5K ": 45500, "$45,500": 45500, "45k USD": 45000, "€45,500": None, "45 km": 45, "45km": 45, "12k3": 123, "negotiable": None,
          "45500.5.0": None, "£1": None, "-45500": 45500, None: None}
MILEAGES = {"100k km": 100000, "100000KM": 100000, "62150.4 miles": 62150.4 * 1.609, "62k Miles": 62000 * 1.609, "$12000": None, "€5": None, "100,000": 100000,
            "100 000": 100000, "5km": 5, "unknown": None, None: None}
OWNERS = {"2": 2, "two": 2, "Two owners": 2, "first owner": 1, "ninth": 9, "3+": 3, "2nd": 2, "ten": None, "owner one": None, "": None, None: None}


def test_meant_years_extend_parsed_ones(spark, sf001):
    both = landed.values_by_meaning(spark, sf001).select("year").groupBy("year").count()
    parsed = landed.parse_year_cells(spark, sf001).where("year IS NULL").count()
    assert sum(r["count"] for r in both.where("year IS NULL").collect()) < parsed
