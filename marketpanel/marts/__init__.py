"""Transform raw observations into staging views, the monthly base mart and three derived marts."""
