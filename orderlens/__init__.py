"""orderlens: a Spark-native engine that cleans, joins and enriches marketplace order data.

Raw order, line, customer, seller and geocoder exports become one row per delivered order and
seller, with the order value, the delivery centroid, the index close on the purchase day and the
weather on the delivery day. Everything is expressed as lazy DataFrame plans so that Catalyst and
adaptive execution choose the physical strategy; Python runs on executors only for the optional
weather fetch.
"""

__version__ = "0.1.0"
