"""Sales reports. Amounts are summed without currency conversion or filtering on shipment status.

Most reports take `(spark, location)` and read the core tables there, so profit is calculated from
current product costs. Reports in `star` and `standard` read the star schema, whose fact table
stores the profit calculated when each sale was loaded.
"""
