-- Counts of every non-empty decile bin of the numeric loan inputs, with the bin edges.
SELECT feature, bin::INT AS bin, any_value(edges[bin + 1]) AS lower, any_value(edges[bin + 2]) AS upper,
       count(*)::BIGINT AS n
FROM numeric_bins GROUP BY feature, bin
