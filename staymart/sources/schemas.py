"""Declared layouts of the raw extracts.

Columns bind by position, as in a headered CSV extract, so order matters. Ids are 64-bit.
Money columns stay text until a money parser turns them into numbers; flags (``t``/``f``),
lists (``{TV,Wifi}``, ``['email', 'phone']``) and rates (``95%``) stay text as delivered.
Three URL columns and ``neighbourhood_group`` are declared float by the source layout and are
kept that way, so any text in them reads as NULL.
"""

from __future__ import annotations

# Column layout of calendar.csv: one night of one listing.
CALENDAR = "listing_id bigint, date date, available string, price string"

# Column layout of listings.csv: the 16-column listing summary.
LISTINGS = (
    "id bigint, name string, host_id bigint, host_name string, neighbourhood_group float, "
    "neighbourhood string, latitude float, longitude float, room_type string, price int, "
    "minimum_nights int, number_of_reviews int, last_review date, reviews_per_month float, "
    "calculated_host_listings_count int, availability_365 int"
)

# Column layout of listings_details.csv: the 96-column wide listing extract.
LISTINGS_DETAILS = (
    "id bigint, listing_url string, scrape_id bigint, last_scraped date, name string, "
    "summary string, space string, description string, experiences_offered string, "
    "neighborhood_overview string, notes string, transit string, access string, "
    "interaction string, house_rules string, thumbnail_url float, medium_url float, "
    "picture_url string, xl_picture_url float, host_id bigint, host_url string, "
    "host_name string, host_since date, host_location string, host_about string, "
    "host_response_time string, host_response_rate string, host_acceptance_rate int, "
    "host_is_superhost string, host_thumbnail_url string, host_picture_url string, "
    "host_neighbourhood string, host_listings_count float, host_total_listings_count float, "
    "host_verifications string, host_has_profile_pic string, host_identity_verified string, "
    "street string, neighbourhood string, neighbourhood_cleansed string, "
    "neighbourhood_group_cleansed string, city string, state string, zipcode string, "
    "market string, smart_location string, country_code string, country string, "
    "latitude float, longitude float, is_location_exact string, property_type string, "
    "room_type string, accommodates int, bathrooms float, bedrooms float, beds float, "
    "bed_type string, amenities string, square_feet float, price string, weekly_price string, "
    "monthly_price string, security_deposit string, cleaning_fee string, guests_included int, "
    "extra_people string, minimum_nights int, maximum_nights int, calendar_updated string, "
    "has_availability string, availability_30 int, availability_60 int, availability_90 int, "
    "availability_365 int, calendar_last_scraped date, number_of_reviews int, "
    "first_review date, last_review date, review_scores_rating float, "
    "review_scores_accuracy float, review_scores_cleanliness float, "
    "review_scores_checkin float, review_scores_communication float, "
    "review_scores_location float, review_scores_value float, requires_license string, "
    "license string, jurisdiction_names string, instant_bookable string, "
    "is_business_travel_ready string, cancellation_policy string, "
    "require_guest_profile_picture string, require_guest_phone_verification string, "
    "calculated_host_listings_count int, reviews_per_month float"
)

# Column layout of neighbourhoods.csv.
NEIGHBOURHOODS = "neighbourhood_group float, neighbourhood string"

# Column layout of reviews.csv: one row per review, listing and date only.
REVIEWS = "listing_id bigint, date date"

# Column layout of reviews_details.csv: one row per review with reviewer and text.
REVIEWS_DETAILS = (
    "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, "
    "comments string"
)

# Storage notifications announcing uploaded snapshot files.
FILE_ARRIVALS = (
    "event_id bigint, bucket string, name string, size_bytes bigint, generation bigint, "
    "event_type string, event_time timestamp, received_time timestamp"
)

EXTRACTS = {
    "calendar": CALENDAR,
    "listings": LISTINGS,
    "listings_details": LISTINGS_DETAILS,
    "neighbourhoods": NEIGHBOURHOODS,
    "reviews": REVIEWS,
    "reviews_details": REVIEWS_DETAILS,
}

# Extracts of the previous scrape, kept beside the current ones for comparison.
EARLIER = {"earlier_calendar": CALENDAR, "earlier_listings": LISTINGS,
           "earlier_listings_details": LISTINGS_DETAILS}

SOURCES = dict(EXTRACTS, file_arrivals=FILE_ARRIVALS, **EARLIER)

# Columns of listings_details that the build drops before removing repeated rows: free text
# that reaches no table, picture and host URLs, host profile fields and two unused flags.
DETAILS_DROPPED = (
    "neighborhood_overview", "notes", "interaction", "thumbnail_url", "medium_url",
    "picture_url", "xl_picture_url", "host_url", "host_since", "host_location", "host_about",
    "host_thumbnail_url", "host_picture_url", "neighbourhood_group_cleansed",
    "require_guest_profile_picture",
)

# Money columns of listings_details, parsed after the repeated rows are removed.
DETAILS_MONEY = (
    "price", "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "extra_people",
)


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL layout, in declared order."""
    return [part.strip().split()[0] for part in ddl.split(",")]
