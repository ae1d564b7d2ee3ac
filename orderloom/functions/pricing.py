"""Pricing rules for order lines: price-based discounts, tax and the final billed amount."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.money import round_half_away


@dataclass(frozen=True)
class DiscountBand:
    """A discount band covering prices up to ``limit`` that match no earlier band. The last band has no limit."""

    name: str
    rate: float
    limit: float | None = None
    includes_limit: bool = False

    def reaches(self, price: Column) -> Column:
        return price <= self.limit if self.includes_limit else price < self.limit


# Current tax rate and discount bands. Discount rates are not monotonic in price.
TAX_RATE = 0.175
CURRENT_BANDS = (
    DiscountBand("under_20", 0.0, limit=20),
    DiscountBand("20_to_200", 0.07, limit=200, includes_limit=True),
    DiscountBand("200_to_600", 0.05, limit=600),
    DiscountBand("from_600", 0.07),
)

# Alternative scheme in which the discount rate never decreases as the price increases.
RISING_BANDS = (
    DiscountBand("under_20", 0.0, limit=20),
    DiscountBand("20_to_600", 0.05, limit=600),
    DiscountBand("from_600", 0.07),
)

DISCOUNT_SCHEMES = {"current": CURRENT_BANDS, "rising": RISING_BANDS}


@dataclass(frozen=True)
class Tariff:
    """A named discount scheme together with a tax rate."""

    scheme: str = "current"
    bands: tuple[DiscountBand, ...] = CURRENT_BANDS
    tax_rate: float = TAX_RATE

    def __post_init__(self) -> None:
        limits = [band.limit for band in self.bands[:-1]]
        if (
            not self.bands
            or self.bands[-1].limit is not None
            or None in limits
            or limits != sorted(limits)
        ):
            raise ValueError(
                "Bands need ascending limits, and the last band must have none."
            )

    def __str__(self) -> str:
        return f"{self.scheme}:{self.tax_rate}"

    @classmethod
    def parse(cls, text: str) -> "Tariff":
        """Parse a tariff from a known scheme name and a tax rate, such as ``rising:0.2``."""
        scheme, _, tax_rate = text.partition(":")
        if scheme not in DISCOUNT_SCHEMES:
            raise ValueError(
                f"The scheme must be one of {', '.join(DISCOUNT_SCHEMES)}."
            )
        return cls(scheme, DISCOUNT_SCHEMES[scheme], float(tax_rate))

    def band_name(self, price: Column) -> Column:
        """Return the name of the matching discount band, or 'unpriced' for a null price."""
        return F.when(price.isNull(), "unpriced").otherwise(
            self._by_band(price, lambda band: band.name)
        )

    def promo_rate(self, price: Column) -> Column:
        """Return the discount rate. A null price matches no bounded band, so it falls through to the last one."""
        return self._by_band(price, lambda band: float(band.rate))

    def promo_amount(self, price: Column) -> Column:
        """Return the unrounded discount amount."""
        return self.promo_rate(price) * price

    def tax(self, price: Column) -> Column:
        """Return the unrounded tax on the pre-discount price."""
        return price * self.tax_rate

    def bill(self, price: Column) -> Column:
        """Return price minus discount plus tax, rounded to whole units."""
        return round_half_away(price - self.promo_amount(price) + self.tax(price))

    def _by_band(
        self, price: Column, get_value: Callable[[DiscountBand], object]
    ) -> Column:
        *bounded_bands, last_band = self.bands
        return F.coalesce(
            *(F.when(band.reaches(price), get_value(band)) for band in bounded_bands),
            F.lit(get_value(last_band)),
        )


CURRENT_TARIFF = Tariff()
