"""Given names by gender and script; none is in two lists.

Left out are names that mostly stand for something else before a capital letter, such as months
(April, June) and the first words of sentences (Will, May).
"""

GIVEN_NAMES = {
    "female latin": """
        Maria Anna Elizabeth Jennifer Patricia Linda Barbara Susan Laura Julia Sophie Camille Ursula Katharina Carmen Lucia
        Mary Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol Amanda Melissa Deborah
        Stephanie Dorothy Rebecca Sharon Cynthia Amy Kathleen Angela Shirley Brenda Emma Pamela Nicole Helen Samantha Katherine
        Christine Debra Rachel Carolyn Janet Catherine Heather Diane Olivia Julie Joyce Virginia Victoria Kelly Lauren Christina Joan
        Evelyn Judith Megan Andrea Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Sara Madison Frances Kathryn Janice Abigail
        Alice Judy Sophia Grace Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa Diana Natalie Brittany Charlotte Marie
        Kayla Alexis Lori Jane Kate Katie Ellen Anne Eleanor Lucy Ruth Rose Ruby Sally Wendy Tina Tracy Vanessa Veronica Yvonne Zoe
        Chloe Mia Ava Amelia Harper Ella Lily Nora Hazel Violet Aurora Stella Leah Audrey Claire Caroline Naomi Sadie Josephine Edith
        Ethel Irene Jill Joanna Joanne Kathy Lois Lorraine Louise Lydia Marjorie Maureen Melanie Monica Norma Paula Peggy Penelope
        Phyllis Rita Roberta Robin Rosemary Sheila Sylvia Tammy Thelma Valerie Vera Vivian Wanda Fiona Siobhan Gillian Imogen Molly
        Sabine Petra Monika Heike Gabriele Renate Helga Ingrid Brigitte Birgit Karin Silke Anja Katrin Kerstin Claudia Martina Susanne
        Stefanie Nadine Tanja Sonja Ute Gisela Erika Christa Elke Angelika Hannelore Hildegard Ilse Inge Jutta Gudrun Greta Frieda Lena
        Leonie Lea Johanna Franziska Elisabeth Margarete Marlene Antje Annette Bettina Cornelia Doreen Dagmar Edeltraud Eva Heidi Ines
        Jana Kirsten Magdalena Manuela Mareike Miriam Nina Regina Sigrid Simone Svenja Ulrike Verena Waltraud Wiebke Luise Charlotta
        Nathalie Isabelle Sylvie Martine Monique Françoise Jeanne Madeleine Hélène Élodie Élise Émilie Céline Aurélie Chantal
        Véronique Valérie Sandrine Stéphanie Geneviève Colette Odette Josiane Manon Léa Inès Juliette Margaux Mathilde Pauline
        Clémence Agnès Brigitta Corinne Delphine Dominique Florence Gaëlle Laure Marguerite Marion Mireille Noémie Solène Yvette Thérèse
        Ana Isabel Pilar Dolores Josefa Rosario Mercedes Concepción Francisca Antonia Cristina Marta Lucía María Elena Raquel Beatriz
        Rocío Silvia Alicia Inmaculada Montserrat Nuria Consuelo Encarnación Esperanza Guadalupe Juana Luisa Margarita Marisol Paloma
        Ximena Valentina Camila Daniela Gabriela Fernanda Alejandra Adriana Catalina Leticia Lorena Mónica Noelia Sofía Verónica Yolanda
        Giulia Chiara Francesca Federica Alessandra Giovanna Paola Elisa Ilaria Serena Giorgia Bianca Rosa Caterina Raffaella Ornella
        Agnieszka Katarzyna Małgorzata Ewa Krystyna Barbora Zofia Jadwiga Halina Danuta Aleksandra Magda Zuzana Tereza Jitka
        Ingeborg Astrid Freja Solveig Sigrun Linnea Maja Elin Karolina Annika Kaisa Aino Saskia Femke Anneke Marijke Sanne Lotte
        Fatima Aisha Khadija Zainab Maryam Layla Leila Yasmin Amina Noor Samira Salma Hana Rania Farah Zahra Ayşe Elif Zeynep Emine
        Priya Anjali Sunita Lakshmi Pooja Neha Deepika Kavita Anita Meera Divya Sakura Yuki Yoko Keiko Akiko Haruka Naoko Mei Xiu Ling
        Olga Natalia Natalya Tatiana Irina Svetlana Ekaterina Anastasia Ludmila Galina Oksana Yelena Nadezhda Larisa Daria Polina Ioana
        Chiamaka Ngozi Adaeze Wanjiru Amara Thandiwe Nomvula Latoya Keisha Ebony Shanice Tamika""".split(),
    "male latin": """
        James Robert Michael William David Richard Thomas Daniel Peter Hans Pierre Jacques Carlos Javier Klaus Stefan
        John Joseph Charles Christopher Matthew Anthony Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Timothy Ronald
        Edward Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander
        Frank Patrick Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Douglas Zachary Kyle Noah Ethan Jeremy Walter
        Keith Roger Terry Sean Austin Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan
        Alan Juan Albert Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip Phillip Eugene Mark Luke Liam
        Oliver Lucas Owen Isaac Caleb Connor Evan Hunter Ian Julian Levi Max Miles Oscar Simon Theodore Theo Leo Tom Tim Jim Jimmy
        Bob Bill Mike Dave Steve Chris Matt Dan Ben Sam Tony Greg Jeff Ken Ron Don Ted Fred Frederick Ernest Howard Clarence Leonard
        Stanley Norman Herbert Alfred Francis Lewis Louis Martin Neil Nigel Graham Geoffrey Hugh Colin Craig Darren Derek Duncan Gavin
        Gordon Hamish Alistair Angus Callum Ewan Declan Finn Brendan Cormac Rhys Gareth Clive Barry Adrian Malcolm Marcus Maurice
        Victor Wesley Warren Travis Todd Troy Shawn Shane Seth Rodney Ricky Reginald Micah Melvin Marvin Leroy Lester Glenn Floyd
        Wolfgang Jürgen Günter Günther Manfred Uwe Dieter Horst Helmut Gerhard Bernd Werner Frederik Heinz Karl Kurt Heinrich Friedrich
        Wilhelm Otto Ernst Hermann Joachim Rainer Ralf Jörg Jens Torsten Thorsten Andreas Matthias Markus Christian Sebastian Florian
        Tobias Felix Lukas Jonas Leon Moritz Johannes Johann Georg Franz Josef Anton Alois Rudolf Siegfried Volker Detlef Dirk Sven Axel
        Holger Olaf Ingo Kai Lars Malte Niklas Ulrich Walther Steffen Marco Mario Michel Maximilian Philipp Benedikt Dominik Erich
        Jean Philippe Alain Bernard André Claude Christophe Nicolas Laurent Frédéric Sébastien Julien Antoine Guillaume Mathieu François
        Étienne Émile Éric Gérard René Marcel Henri Lucien Roland Serge Thierry Yves Olivier Pascal Patrice Didier Denis Bruno
        Hugo Théo Mathis Gaston Gilles Guy Hervé Jérôme Jules Luc Marc Maxime Quentin Rémi Romain Stéphane Tristan Xavier Yann Benoît
        José Antonio Manuel Francisco Miguel Pedro Luis Ángel Alejandro Rafael Fernando Pablo Sergio Jorge Alberto Álvaro Diego Adrián
        Raúl Enrique Ramón Vicente Andrés Joaquín Santiago Eduardo Ignacio Jaime Ricardo Roberto Salvador Emilio Julio Mateo Matías
        Agustín Arturo César Cristóbal Esteban Felipe Gonzalo Guillermo Gustavo Héctor Iván Jesús Lorenzo Martín Óscar Rodrigo Tomás
        Giovanni Giuseppe Luca Matteo Francesco Alessandro Davide Stefano Paolo Luigi Riccardo Fabio Massimo Enzo Pietro
        João Paulo Tiago Nuno Rui Vasco Piotr Krzysztof Andrzej Tomasz Paweł Jan Stanisław Marcin Marek Grzegorz Jerzy Jakub Jiří Petr
        Pavel Václav Zoltán László István Gábor Erik Anders Nils Magnus Gustav Bjørn Bjorn Olav Håkon Henrik Mikkel Søren Jukka Mikko
        Willem Pieter Joost Ruben Sander Bram Jeroen Maarten Mohammed Muhammad Mohamed Ahmed Ali Omar Hassan Hussein Ibrahim Khalid
        Mustafa Yusuf Youssef Karim Tariq Bilal Mehmet Murat Emre Raj Rahul Amit Sanjay Vijay Arjun Ravi Suresh Rajesh Anil Vikram
        Hiroshi Takashi Kenji Haruto Satoshi Akira Wei Ming Jun Hao Minh Ivan Sergei Sergey Dmitri Dmitry Andrei Alexei Mikhail Nikolai
        Vladimir Boris Igor Oleg Yuri Viktor Maxim Anatoly Konstantin Kwame Kofi Chinedu Emeka Sipho Thabo DeShawn Jamal Tyrone Darnell
        """.split(),
    "female cyrillic": """
        Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Людмила Галина Валентина Надежда Любовь Юлия Марина
        Нина Лариса Дарья Полина Ксения Виктория Александра Софья София Вера Алина Алёна Алла Антонина Валерия Вероника Евгения Елизавета
        Жанна Зинаида Зоя Инна Кристина Лидия Маргарита Оксана Раиса Тамара Эльвира Яна Диана Арина Варвара Наталия Клавдия""".split(),
    "male cyrillic": """
        Иван Сергей Дмитрий Александр Андрей Алексей Михаил Николай Владимир Евгений Максим Павел Игорь Олег Юрий Виктор Константин Роман
        Антон Артём Артем Анатолий Аркадий Борис Вадим Валентин Валерий Василий Виталий Владислав Вячеслав Геннадий Георгий Григорий
        Даниил Денис Егор Илья Кирилл Лев Леонид Матвей Никита Пётр Петр Руслан Семён Станислав Степан Тимофей Фёдор Эдуард Ярослав
        """.split(),
}
