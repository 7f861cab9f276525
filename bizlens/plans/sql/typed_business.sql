-- The typed business table, as the business loader converts raw records.
SELECT business_id, name, address, city, state, postal_code,
       TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(13,2)) AS latitude,
       TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(13,2)) AS longitude,
       TRY_CAST(CAST(stars AS VARCHAR) AS DECIMAL(13,2)) AS stars,
       CAST(review_count AS VARCHAR) AS review_count, is_open,
       hours.Monday AS Monday, hours.Tuesday AS Tuesday, hours.Wednesday AS Wednesday,
       hours.Thursday AS Thursday, hours.Friday AS Friday, hours.Saturday AS Saturday,
       hours.Sunday AS Sunday, categories,
       attributes.RestaurantsReservations AS RestaurantsReservations,
       attributes.GoodForMeal AS GoodForMeal, attributes.BusinessParking AS BusinessParking,
       attributes.Caters AS Caters, attributes.NoiseLevel AS NoiseLevel,
       attributes.RestaurantsTableService AS RestaurantsTableService,
       attributes.RestaurantsTakeOut AS RestaurantsTakeOut,
       attributes.RestaurantsPriceRange2 AS RestaurantsPriceRange2,
       attributes.OutdoorSeating AS OutdoorSeating, attributes.BikeParking AS BikeParking,
       attributes.Ambience AS Ambience, attributes.HasTV AS HasTV, attributes.WiFi AS WiFi,
       attributes.GoodForKids AS GoodForKids, attributes.Alcohol AS Alcohol,
       attributes.RestaurantsAttire AS RestaurantsAttire,
       attributes.RestaurantsGoodForGroups AS RestaurantsGoodForGroups,
       attributes.RestaurantsDelivery AS RestaurantsDelivery
FROM business
