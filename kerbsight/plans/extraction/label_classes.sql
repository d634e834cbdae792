-- The classes whose lines are kept, in the order of their ids.
SELECT ['Car', 'Pedestrian', 'Cyclist', 'Van', 'Truck'] AS classes
