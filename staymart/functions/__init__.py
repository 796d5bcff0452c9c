"""Column expressions: money parsing, text normalisation and geodesy."""
from staymart.functions.money import exact_money, money_parser, strip_currency, whole_money
from staymart.functions.text import (amenity_items, display_null, norm_city, norm_flag,
                                     verification_items, words)

__all__ = [ "exact_money",
           "money_parser", "strip_currency", "whole_money", "amenity_items", "display_null",
           "norm_city", "norm_flag", "verification_items", "words"]
