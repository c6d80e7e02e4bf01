SELECT unnest(range(2020, 2027)) AS ano,
       unnest([0.75, 0.75, 0.75, 0.75, 0.80, 0.93, 0.94])::DOUBLE AS lo,
       unnest([0.90, 0.90, 0.90, 0.90, 0.93, 0.99, 0.99])::DOUBLE AS hi
