"""Price resampling, daily market views, risk metrics and correlations between symbols."""
