"""Reports over the processed layer.

Every function takes processed rows, whether read from the stored table or computed on the fly.
Amounts are in each country's local currency, so they are never summed across countries.
"""
