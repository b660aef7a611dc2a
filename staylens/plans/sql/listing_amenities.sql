SELECT id, last_scraped, CAST(pos AS INTEGER) AS pos, amenities[pos] AS amenity
FROM (SELECT id, last_scraped, amenities, unnest(generate_series(1, len(amenities))) AS pos
      FROM listings WHERE len(amenities) > 0)
