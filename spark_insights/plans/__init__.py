"""The analyses, one module per business area.

* ``trips``       -- taxi payment mart
* ``content``     -- reading and listening service: rankings, segments, versions, tags
* ``listings``    -- property listings: outlier trimming, liquidity, seasonality
* ``experiments`` -- app A/B test: exploration, sizing, split checks, tests
* ``shop``        -- online shop: cleaning, profiling, export, dashboard metrics
* ``wholesale``   -- B2B sales: metrics, slices, trends, period comparison
"""
