"""DataFrame -> DataFrame building blocks shared by the jobs."""

from staymart.operators.clean import (clean_calendar, clean_details, clean_listings,
                                      clean_reviews, clean_reviews_details, narrow_details)
from staymart.operators.nights import (listing_base_prices, listing_cities,
                                       listing_neighbourhoods, neighbourhood_listing_prices,
                                       night_status, priced_nights)
from staymart.operators.runs import date_runs
from staymart.operators.skew import key_fanout, skew_join

__all__ = ["clean_calendar", "clean_details", "clean_listings", "clean_reviews",
           "clean_reviews_details", "narrow_details", "listing_base_prices", "listing_cities",
           "listing_neighbourhoods", "neighbourhood_listing_prices", "night_status",
           "priced_nights", "date_runs", "key_fanout", "skew_join"]
